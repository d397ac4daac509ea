SELECT DISTINCT 'bank_customer' AS table_name, 'primary_branch_id' AS column_name, customer_id AS record_id, primary_branch_id AS missing_value FROM bank_customer WHERE primary_branch_id IS NOT NULL AND primary_branch_id NOT IN (SELECT branch_id FROM branch WHERE branch_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'account' AS table_name, 'branch_id' AS column_name, account_id AS record_id, branch_id AS missing_value FROM account WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branch WHERE branch_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, 'branch_id' AS column_name, transaction_id AS record_id, branch_id AS missing_value FROM account_transaction WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branch WHERE branch_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'loan' AS table_name, 'branch_id' AS column_name, loan_id AS record_id, branch_id AS missing_value FROM loan WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branch WHERE branch_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'account' AS table_name, 'product_id' AS column_name, account_id AS record_id, product_id AS missing_value FROM account WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'loan' AS table_name, 'product_id' AS column_name, loan_id AS record_id, product_id AS missing_value FROM loan WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'customer_account_relationship' AS table_name, 'customer_id' AS column_name, relationship_id AS record_id, customer_id AS missing_value FROM customer_account_relationship WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM bank_customer WHERE customer_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'loan' AS table_name, 'customer_id' AS column_name, loan_id AS record_id, customer_id AS missing_value FROM loan WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM bank_customer WHERE customer_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'customer_account_relationship' AS table_name, 'account_id' AS column_name, relationship_id AS record_id, account_id AS missing_value FROM customer_account_relationship WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM account WHERE account_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, 'account_id' AS column_name, transaction_id AS record_id, account_id AS missing_value FROM account_transaction WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM account WHERE account_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'loan_payment' AS table_name, 'loan_id' AS column_name, loan_payment_id AS record_id, loan_id AS missing_value FROM loan_payment WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loan WHERE loan_id IS NOT NULL)
