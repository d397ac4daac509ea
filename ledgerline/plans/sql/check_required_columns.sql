SELECT 'branch' AS table_name, 'branch_id' AS column_name, CAST(count(*) FILTER (WHERE branch_id IS NULL) AS BIGINT) AS null_rows FROM branch
UNION ALL
SELECT 'branch' AS table_name, 'branch_code' AS column_name, CAST(count(*) FILTER (WHERE branch_code IS NULL) AS BIGINT) AS null_rows FROM branch
UNION ALL
SELECT 'branch' AS table_name, 'branch_name' AS column_name, CAST(count(*) FILTER (WHERE branch_name IS NULL) AS BIGINT) AS null_rows FROM branch
UNION ALL
SELECT 'product' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows FROM product
UNION ALL
SELECT 'product' AS table_name, 'product_code' AS column_name, CAST(count(*) FILTER (WHERE product_code IS NULL) AS BIGINT) AS null_rows FROM product
UNION ALL
SELECT 'product' AS table_name, 'product_name' AS column_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS null_rows FROM product
UNION ALL
SELECT 'product' AS table_name, 'product_category' AS column_name, CAST(count(*) FILTER (WHERE product_category IS NULL) AS BIGINT) AS null_rows FROM product
UNION ALL
SELECT 'product' AS table_name, 'product_type' AS column_name, CAST(count(*) FILTER (WHERE product_type IS NULL) AS BIGINT) AS null_rows FROM product
UNION ALL
SELECT 'bank_customer' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM bank_customer
UNION ALL
SELECT 'bank_customer' AS table_name, 'customer_number' AS column_name, CAST(count(*) FILTER (WHERE customer_number IS NULL) AS BIGINT) AS null_rows FROM bank_customer
UNION ALL
SELECT 'bank_customer' AS table_name, 'customer_type' AS column_name, CAST(count(*) FILTER (WHERE customer_type IS NULL) AS BIGINT) AS null_rows FROM bank_customer
UNION ALL
SELECT 'account' AS table_name, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_rows FROM account
UNION ALL
SELECT 'account' AS table_name, 'account_number' AS column_name, CAST(count(*) FILTER (WHERE account_number IS NULL) AS BIGINT) AS null_rows FROM account
UNION ALL
SELECT 'account' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows FROM account
UNION ALL
SELECT 'account' AS table_name, 'branch_id' AS column_name, CAST(count(*) FILTER (WHERE branch_id IS NULL) AS BIGINT) AS null_rows FROM account
UNION ALL
SELECT 'account' AS table_name, 'account_status' AS column_name, CAST(count(*) FILTER (WHERE account_status IS NULL) AS BIGINT) AS null_rows FROM account
UNION ALL
SELECT 'account' AS table_name, 'open_date' AS column_name, CAST(count(*) FILTER (WHERE open_date IS NULL) AS BIGINT) AS null_rows FROM account
UNION ALL
SELECT 'customer_account_relationship' AS table_name, 'relationship_id' AS column_name, CAST(count(*) FILTER (WHERE relationship_id IS NULL) AS BIGINT) AS null_rows FROM customer_account_relationship
UNION ALL
SELECT 'customer_account_relationship' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM customer_account_relationship
UNION ALL
SELECT 'customer_account_relationship' AS table_name, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_rows FROM customer_account_relationship
UNION ALL
SELECT 'customer_account_relationship' AS table_name, 'relationship_type' AS column_name, CAST(count(*) FILTER (WHERE relationship_type IS NULL) AS BIGINT) AS null_rows FROM customer_account_relationship
UNION ALL
SELECT 'customer_account_relationship' AS table_name, 'relationship_start_date' AS column_name, CAST(count(*) FILTER (WHERE relationship_start_date IS NULL) AS BIGINT) AS null_rows FROM customer_account_relationship
UNION ALL
SELECT 'customer_account_relationship' AS table_name, 'active_flag' AS column_name, CAST(count(*) FILTER (WHERE active_flag IS NULL) AS BIGINT) AS null_rows FROM customer_account_relationship
UNION ALL
SELECT 'account_transaction' AS table_name, 'transaction_id' AS column_name, CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS null_rows FROM account_transaction
UNION ALL
SELECT 'account_transaction' AS table_name, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_rows FROM account_transaction
UNION ALL
SELECT 'account_transaction' AS table_name, 'transaction_date' AS column_name, CAST(count(*) FILTER (WHERE transaction_date IS NULL) AS BIGINT) AS null_rows FROM account_transaction
UNION ALL
SELECT 'account_transaction' AS table_name, 'transaction_type' AS column_name, CAST(count(*) FILTER (WHERE transaction_type IS NULL) AS BIGINT) AS null_rows FROM account_transaction
UNION ALL
SELECT 'account_transaction' AS table_name, 'debit_credit_indicator' AS column_name, CAST(count(*) FILTER (WHERE debit_credit_indicator IS NULL) AS BIGINT) AS null_rows FROM account_transaction
UNION ALL
SELECT 'account_transaction' AS table_name, 'amount' AS column_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_rows FROM account_transaction
UNION ALL
SELECT 'account_transaction' AS table_name, 'signed_amount' AS column_name, CAST(count(*) FILTER (WHERE signed_amount IS NULL) AS BIGINT) AS null_rows FROM account_transaction
UNION ALL
SELECT 'account_transaction' AS table_name, 'transaction_status' AS column_name, CAST(count(*) FILTER (WHERE transaction_status IS NULL) AS BIGINT) AS null_rows FROM account_transaction
UNION ALL
SELECT 'loan' AS table_name, 'loan_id' AS column_name, CAST(count(*) FILTER (WHERE loan_id IS NULL) AS BIGINT) AS null_rows FROM loan
UNION ALL
SELECT 'loan' AS table_name, 'loan_number' AS column_name, CAST(count(*) FILTER (WHERE loan_number IS NULL) AS BIGINT) AS null_rows FROM loan
UNION ALL
SELECT 'loan' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM loan
UNION ALL
SELECT 'loan' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows FROM loan
UNION ALL
SELECT 'loan' AS table_name, 'branch_id' AS column_name, CAST(count(*) FILTER (WHERE branch_id IS NULL) AS BIGINT) AS null_rows FROM loan
UNION ALL
SELECT 'loan' AS table_name, 'loan_status' AS column_name, CAST(count(*) FILTER (WHERE loan_status IS NULL) AS BIGINT) AS null_rows FROM loan
UNION ALL
SELECT 'loan' AS table_name, 'origination_date' AS column_name, CAST(count(*) FILTER (WHERE origination_date IS NULL) AS BIGINT) AS null_rows FROM loan
UNION ALL
SELECT 'loan' AS table_name, 'maturity_date' AS column_name, CAST(count(*) FILTER (WHERE maturity_date IS NULL) AS BIGINT) AS null_rows FROM loan
UNION ALL
SELECT 'loan' AS table_name, 'original_principal' AS column_name, CAST(count(*) FILTER (WHERE original_principal IS NULL) AS BIGINT) AS null_rows FROM loan
UNION ALL
SELECT 'loan' AS table_name, 'current_principal_balance' AS column_name, CAST(count(*) FILTER (WHERE current_principal_balance IS NULL) AS BIGINT) AS null_rows FROM loan
UNION ALL
SELECT 'loan' AS table_name, 'interest_rate' AS column_name, CAST(count(*) FILTER (WHERE interest_rate IS NULL) AS BIGINT) AS null_rows FROM loan
UNION ALL
SELECT 'loan' AS table_name, 'term_months' AS column_name, CAST(count(*) FILTER (WHERE term_months IS NULL) AS BIGINT) AS null_rows FROM loan
UNION ALL
SELECT 'loan_payment' AS table_name, 'loan_payment_id' AS column_name, CAST(count(*) FILTER (WHERE loan_payment_id IS NULL) AS BIGINT) AS null_rows FROM loan_payment
UNION ALL
SELECT 'loan_payment' AS table_name, 'loan_id' AS column_name, CAST(count(*) FILTER (WHERE loan_id IS NULL) AS BIGINT) AS null_rows FROM loan_payment
UNION ALL
SELECT 'loan_payment' AS table_name, 'scheduled_payment_date' AS column_name, CAST(count(*) FILTER (WHERE scheduled_payment_date IS NULL) AS BIGINT) AS null_rows FROM loan_payment
UNION ALL
SELECT 'loan_payment' AS table_name, 'payment_status' AS column_name, CAST(count(*) FILTER (WHERE payment_status IS NULL) AS BIGINT) AS null_rows FROM loan_payment
