SELECT 'branch' AS table_name, 'branch_id' AS column_name,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND k > 1) AS BIGINT) AS duplicate_values,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NOT NULL AND k > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT branch_id AS v, count(*) AS k FROM branch GROUP BY branch_id)
UNION ALL
SELECT 'product' AS table_name, 'product_id' AS column_name,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND k > 1) AS BIGINT) AS duplicate_values,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NOT NULL AND k > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT product_id AS v, count(*) AS k FROM product GROUP BY product_id)
UNION ALL
SELECT 'bank_customer' AS table_name, 'customer_id' AS column_name,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND k > 1) AS BIGINT) AS duplicate_values,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NOT NULL AND k > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT customer_id AS v, count(*) AS k FROM bank_customer GROUP BY customer_id)
UNION ALL
SELECT 'account' AS table_name, 'account_id' AS column_name,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND k > 1) AS BIGINT) AS duplicate_values,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NOT NULL AND k > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT account_id AS v, count(*) AS k FROM account GROUP BY account_id)
UNION ALL
SELECT 'customer_account_relationship' AS table_name, 'relationship_id' AS column_name,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND k > 1) AS BIGINT) AS duplicate_values,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NOT NULL AND k > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT relationship_id AS v, count(*) AS k FROM customer_account_relationship GROUP BY relationship_id)
UNION ALL
SELECT 'account_transaction' AS table_name, 'transaction_id' AS column_name,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND k > 1) AS BIGINT) AS duplicate_values,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NOT NULL AND k > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT transaction_id AS v, count(*) AS k FROM account_transaction GROUP BY transaction_id)
UNION ALL
SELECT 'loan' AS table_name, 'loan_id' AS column_name,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND k > 1) AS BIGINT) AS duplicate_values,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NOT NULL AND k > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT loan_id AS v, count(*) AS k FROM loan GROUP BY loan_id)
UNION ALL
SELECT 'loan_payment' AS table_name, 'loan_payment_id' AS column_name,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND k > 1) AS BIGINT) AS duplicate_values,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NOT NULL AND k > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT loan_payment_id AS v, count(*) AS k FROM loan_payment GROUP BY loan_payment_id)
UNION ALL
SELECT 'branch' AS table_name, 'branch_code' AS column_name,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND k > 1) AS BIGINT) AS duplicate_values,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NOT NULL AND k > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT branch_code AS v, count(*) AS k FROM branch GROUP BY branch_code)
UNION ALL
SELECT 'product' AS table_name, 'product_code' AS column_name,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND k > 1) AS BIGINT) AS duplicate_values,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NOT NULL AND k > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT product_code AS v, count(*) AS k FROM product GROUP BY product_code)
UNION ALL
SELECT 'bank_customer' AS table_name, 'customer_number' AS column_name,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND k > 1) AS BIGINT) AS duplicate_values,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NOT NULL AND k > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT customer_number AS v, count(*) AS k FROM bank_customer GROUP BY customer_number)
UNION ALL
SELECT 'account' AS table_name, 'account_number' AS column_name,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND k > 1) AS BIGINT) AS duplicate_values,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NOT NULL AND k > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT account_number AS v, count(*) AS k FROM account GROUP BY account_number)
UNION ALL
SELECT 'loan' AS table_name, 'loan_number' AS column_name,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND k > 1) AS BIGINT) AS duplicate_values,
       CAST(coalesce(sum(k) FILTER (WHERE v IS NOT NULL AND k > 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT loan_number AS v, count(*) AS k FROM loan GROUP BY loan_number)
