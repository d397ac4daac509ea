SELECT 'bank_customer' AS table_name, 'primary_branch_id' AS column_name, 'branch' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT primary_branch_id) AS BIGINT) AS orphan_values FROM bank_customer WHERE primary_branch_id IS NOT NULL AND primary_branch_id NOT IN (SELECT branch_id FROM branch WHERE branch_id IS NOT NULL)
UNION ALL
SELECT 'account' AS table_name, 'branch_id' AS column_name, 'branch' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT branch_id) AS BIGINT) AS orphan_values FROM account WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branch WHERE branch_id IS NOT NULL)
UNION ALL
SELECT 'account_transaction' AS table_name, 'branch_id' AS column_name, 'branch' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT branch_id) AS BIGINT) AS orphan_values FROM account_transaction WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branch WHERE branch_id IS NOT NULL)
UNION ALL
SELECT 'loan' AS table_name, 'branch_id' AS column_name, 'branch' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT branch_id) AS BIGINT) AS orphan_values FROM loan WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branch WHERE branch_id IS NOT NULL)
UNION ALL
SELECT 'account' AS table_name, 'product_id' AS column_name, 'product' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT product_id) AS BIGINT) AS orphan_values FROM account WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'loan' AS table_name, 'product_id' AS column_name, 'product' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT product_id) AS BIGINT) AS orphan_values FROM loan WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'customer_account_relationship' AS table_name, 'customer_id' AS column_name, 'bank_customer' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS orphan_values FROM customer_account_relationship WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM bank_customer WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'loan' AS table_name, 'customer_id' AS column_name, 'bank_customer' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS orphan_values FROM loan WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM bank_customer WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'customer_account_relationship' AS table_name, 'account_id' AS column_name, 'account' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT account_id) AS BIGINT) AS orphan_values FROM customer_account_relationship WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM account WHERE account_id IS NOT NULL)
UNION ALL
SELECT 'account_transaction' AS table_name, 'account_id' AS column_name, 'account' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT account_id) AS BIGINT) AS orphan_values FROM account_transaction WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM account WHERE account_id IS NOT NULL)
UNION ALL
SELECT 'loan_payment' AS table_name, 'loan_id' AS column_name, 'loan' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT loan_id) AS BIGINT) AS orphan_values FROM loan_payment WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loan WHERE loan_id IS NOT NULL)
