SELECT 'branch' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) = 0 AS empty FROM branch
UNION ALL
SELECT 'product' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) = 0 AS empty FROM product
UNION ALL
SELECT 'bank_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) = 0 AS empty FROM bank_customer
UNION ALL
SELECT 'account' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) = 0 AS empty FROM account
UNION ALL
SELECT 'customer_account_relationship' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) = 0 AS empty FROM customer_account_relationship
UNION ALL
SELECT 'account_transaction' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) = 0 AS empty FROM account_transaction
UNION ALL
SELECT 'loan' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) = 0 AS empty FROM loan
UNION ALL
SELECT 'loan_payment' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) = 0 AS empty FROM loan_payment
