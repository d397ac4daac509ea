SELECT DISTINCT 'branch' AS table_name, branch_id AS record_id, 'branch_id' AS column_name, 'null_required' AS violation FROM branch WHERE branch_id IS NULL
UNION ALL
SELECT DISTINCT 'branch' AS table_name, branch_id AS record_id, 'branch_code' AS column_name, 'null_required' AS violation FROM branch WHERE branch_code IS NULL
UNION ALL
SELECT DISTINCT 'branch' AS table_name, branch_id AS record_id, 'branch_name' AS column_name, 'null_required' AS violation FROM branch WHERE branch_name IS NULL
UNION ALL
SELECT DISTINCT 'branch' AS table_name, branch_id AS record_id, 'branch_code' AS column_name, 'too_long' AS violation FROM branch WHERE length(branch_code) > 10
UNION ALL
SELECT DISTINCT 'branch' AS table_name, branch_id AS record_id, 'branch_name' AS column_name, 'too_long' AS violation FROM branch WHERE length(branch_name) > 100
UNION ALL
SELECT DISTINCT 'branch' AS table_name, branch_id AS record_id, 'region_name' AS column_name, 'too_long' AS violation FROM branch WHERE length(region_name) > 50
UNION ALL
SELECT DISTINCT 'branch' AS table_name, branch_id AS record_id, 'address_line_1' AS column_name, 'too_long' AS violation FROM branch WHERE length(address_line_1) > 150
UNION ALL
SELECT DISTINCT 'branch' AS table_name, branch_id AS record_id, 'city' AS column_name, 'too_long' AS violation FROM branch WHERE length(city) > 100
UNION ALL
SELECT DISTINCT 'branch' AS table_name, branch_id AS record_id, 'state_code' AS column_name, 'too_long' AS violation FROM branch WHERE length(state_code) > 2
UNION ALL
SELECT DISTINCT 'branch' AS table_name, branch_id AS record_id, 'postal_code' AS column_name, 'too_long' AS violation FROM branch WHERE length(postal_code) > 10
UNION ALL
SELECT DISTINCT 'branch' AS table_name, branch_id AS record_id, 'branch_status' AS column_name, 'too_long' AS violation FROM branch WHERE length(branch_status) > 20
UNION ALL
SELECT DISTINCT 'branch' AS table_name, branch_id AS record_id, 'branch_id' AS column_name, 'too_many_digits' AS violation FROM branch WHERE abs(branch_id) >= 10000000000
UNION ALL
SELECT DISTINCT 'product' AS table_name, product_id AS record_id, 'product_id' AS column_name, 'null_required' AS violation FROM product WHERE product_id IS NULL
UNION ALL
SELECT DISTINCT 'product' AS table_name, product_id AS record_id, 'product_code' AS column_name, 'null_required' AS violation FROM product WHERE product_code IS NULL
UNION ALL
SELECT DISTINCT 'product' AS table_name, product_id AS record_id, 'product_name' AS column_name, 'null_required' AS violation FROM product WHERE product_name IS NULL
UNION ALL
SELECT DISTINCT 'product' AS table_name, product_id AS record_id, 'product_category' AS column_name, 'null_required' AS violation FROM product WHERE product_category IS NULL
UNION ALL
SELECT DISTINCT 'product' AS table_name, product_id AS record_id, 'product_type' AS column_name, 'null_required' AS violation FROM product WHERE product_type IS NULL
UNION ALL
SELECT DISTINCT 'product' AS table_name, product_id AS record_id, 'product_code' AS column_name, 'too_long' AS violation FROM product WHERE length(product_code) > 20
UNION ALL
SELECT DISTINCT 'product' AS table_name, product_id AS record_id, 'product_name' AS column_name, 'too_long' AS violation FROM product WHERE length(product_name) > 100
UNION ALL
SELECT DISTINCT 'product' AS table_name, product_id AS record_id, 'product_category' AS column_name, 'too_long' AS violation FROM product WHERE length(product_category) > 20
UNION ALL
SELECT DISTINCT 'product' AS table_name, product_id AS record_id, 'product_type' AS column_name, 'too_long' AS violation FROM product WHERE length(product_type) > 50
UNION ALL
SELECT DISTINCT 'product' AS table_name, product_id AS record_id, 'product_id' AS column_name, 'too_many_digits' AS violation FROM product WHERE abs(product_id) >= 10000000000
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'customer_id' AS column_name, 'null_required' AS violation FROM bank_customer WHERE customer_id IS NULL
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'customer_number' AS column_name, 'null_required' AS violation FROM bank_customer WHERE customer_number IS NULL
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'customer_type' AS column_name, 'null_required' AS violation FROM bank_customer WHERE customer_type IS NULL
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'customer_number' AS column_name, 'too_long' AS violation FROM bank_customer WHERE length(customer_number) > 20
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'customer_type' AS column_name, 'too_long' AS violation FROM bank_customer WHERE length(customer_type) > 20
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'first_name' AS column_name, 'too_long' AS violation FROM bank_customer WHERE length(first_name) > 100
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'last_name' AS column_name, 'too_long' AS violation FROM bank_customer WHERE length(last_name) > 100
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'business_name' AS column_name, 'too_long' AS violation FROM bank_customer WHERE length(business_name) > 200
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'tax_id_last_four' AS column_name, 'too_long' AS violation FROM bank_customer WHERE length(tax_id_last_four) > 4
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'phone_number' AS column_name, 'too_long' AS violation FROM bank_customer WHERE length(phone_number) > 25
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'email_address' AS column_name, 'too_long' AS violation FROM bank_customer WHERE length(email_address) > 200
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'address_line_1' AS column_name, 'too_long' AS violation FROM bank_customer WHERE length(address_line_1) > 150
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'city' AS column_name, 'too_long' AS violation FROM bank_customer WHERE length(city) > 100
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'state_code' AS column_name, 'too_long' AS violation FROM bank_customer WHERE length(state_code) > 2
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'postal_code' AS column_name, 'too_long' AS violation FROM bank_customer WHERE length(postal_code) > 10
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'risk_rating' AS column_name, 'too_long' AS violation FROM bank_customer WHERE length(risk_rating) > 20
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'customer_status' AS column_name, 'too_long' AS violation FROM bank_customer WHERE length(customer_status) > 20
UNION ALL
SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, 'customer_id' AS column_name, 'too_many_digits' AS violation FROM bank_customer WHERE abs(customer_id) >= 1000000000000
UNION ALL
SELECT DISTINCT 'account' AS table_name, account_id AS record_id, 'account_id' AS column_name, 'null_required' AS violation FROM account WHERE account_id IS NULL
UNION ALL
SELECT DISTINCT 'account' AS table_name, account_id AS record_id, 'account_number' AS column_name, 'null_required' AS violation FROM account WHERE account_number IS NULL
UNION ALL
SELECT DISTINCT 'account' AS table_name, account_id AS record_id, 'product_id' AS column_name, 'null_required' AS violation FROM account WHERE product_id IS NULL
UNION ALL
SELECT DISTINCT 'account' AS table_name, account_id AS record_id, 'branch_id' AS column_name, 'null_required' AS violation FROM account WHERE branch_id IS NULL
UNION ALL
SELECT DISTINCT 'account' AS table_name, account_id AS record_id, 'account_status' AS column_name, 'null_required' AS violation FROM account WHERE account_status IS NULL
UNION ALL
SELECT DISTINCT 'account' AS table_name, account_id AS record_id, 'open_date' AS column_name, 'null_required' AS violation FROM account WHERE open_date IS NULL
UNION ALL
SELECT DISTINCT 'account' AS table_name, account_id AS record_id, 'account_number' AS column_name, 'too_long' AS violation FROM account WHERE length(account_number) > 20
UNION ALL
SELECT DISTINCT 'account' AS table_name, account_id AS record_id, 'account_status' AS column_name, 'too_long' AS violation FROM account WHERE length(account_status) > 20
UNION ALL
SELECT DISTINCT 'account' AS table_name, account_id AS record_id, 'statement_cycle' AS column_name, 'too_long' AS violation FROM account WHERE length(statement_cycle) > 10
UNION ALL
SELECT DISTINCT 'account' AS table_name, account_id AS record_id, 'account_id' AS column_name, 'too_many_digits' AS violation FROM account WHERE abs(account_id) >= 1000000000000
UNION ALL
SELECT DISTINCT 'customer_account_relationship' AS table_name, relationship_id AS record_id, 'relationship_id' AS column_name, 'null_required' AS violation FROM customer_account_relationship WHERE relationship_id IS NULL
UNION ALL
SELECT DISTINCT 'customer_account_relationship' AS table_name, relationship_id AS record_id, 'customer_id' AS column_name, 'null_required' AS violation FROM customer_account_relationship WHERE customer_id IS NULL
UNION ALL
SELECT DISTINCT 'customer_account_relationship' AS table_name, relationship_id AS record_id, 'account_id' AS column_name, 'null_required' AS violation FROM customer_account_relationship WHERE account_id IS NULL
UNION ALL
SELECT DISTINCT 'customer_account_relationship' AS table_name, relationship_id AS record_id, 'relationship_type' AS column_name, 'null_required' AS violation FROM customer_account_relationship WHERE relationship_type IS NULL
UNION ALL
SELECT DISTINCT 'customer_account_relationship' AS table_name, relationship_id AS record_id, 'relationship_start_date' AS column_name, 'null_required' AS violation FROM customer_account_relationship WHERE relationship_start_date IS NULL
UNION ALL
SELECT DISTINCT 'customer_account_relationship' AS table_name, relationship_id AS record_id, 'active_flag' AS column_name, 'null_required' AS violation FROM customer_account_relationship WHERE active_flag IS NULL
UNION ALL
SELECT DISTINCT 'customer_account_relationship' AS table_name, relationship_id AS record_id, 'relationship_type' AS column_name, 'too_long' AS violation FROM customer_account_relationship WHERE length(relationship_type) > 30
UNION ALL
SELECT DISTINCT 'customer_account_relationship' AS table_name, relationship_id AS record_id, 'relationship_id' AS column_name, 'too_many_digits' AS violation FROM customer_account_relationship WHERE abs(relationship_id) >= 1000000000000000
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, transaction_id AS record_id, 'transaction_id' AS column_name, 'null_required' AS violation FROM account_transaction WHERE transaction_id IS NULL
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, transaction_id AS record_id, 'account_id' AS column_name, 'null_required' AS violation FROM account_transaction WHERE account_id IS NULL
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, transaction_id AS record_id, 'transaction_date' AS column_name, 'null_required' AS violation FROM account_transaction WHERE transaction_date IS NULL
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, transaction_id AS record_id, 'transaction_type' AS column_name, 'null_required' AS violation FROM account_transaction WHERE transaction_type IS NULL
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, transaction_id AS record_id, 'debit_credit_indicator' AS column_name, 'null_required' AS violation FROM account_transaction WHERE debit_credit_indicator IS NULL
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, transaction_id AS record_id, 'amount' AS column_name, 'null_required' AS violation FROM account_transaction WHERE amount IS NULL
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, transaction_id AS record_id, 'signed_amount' AS column_name, 'null_required' AS violation FROM account_transaction WHERE signed_amount IS NULL
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, transaction_id AS record_id, 'transaction_status' AS column_name, 'null_required' AS violation FROM account_transaction WHERE transaction_status IS NULL
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, transaction_id AS record_id, 'transaction_type' AS column_name, 'too_long' AS violation FROM account_transaction WHERE length(transaction_type) > 30
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, transaction_id AS record_id, 'transaction_channel' AS column_name, 'too_long' AS violation FROM account_transaction WHERE length(transaction_channel) > 30
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, transaction_id AS record_id, 'debit_credit_indicator' AS column_name, 'too_long' AS violation FROM account_transaction WHERE length(debit_credit_indicator) > 10
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, transaction_id AS record_id, 'description' AS column_name, 'too_long' AS violation FROM account_transaction WHERE length(description) > 500
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, transaction_id AS record_id, 'merchant_name' AS column_name, 'too_long' AS violation FROM account_transaction WHERE length(merchant_name) > 200
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, transaction_id AS record_id, 'reference_number' AS column_name, 'too_long' AS violation FROM account_transaction WHERE length(reference_number) > 50
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, transaction_id AS record_id, 'transaction_status' AS column_name, 'too_long' AS violation FROM account_transaction WHERE length(transaction_status) > 20
UNION ALL
SELECT DISTINCT 'account_transaction' AS table_name, transaction_id AS record_id, 'transaction_id' AS column_name, 'too_many_digits' AS violation FROM account_transaction WHERE abs(transaction_id) >= 1000000000000000000
UNION ALL
SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, 'loan_id' AS column_name, 'null_required' AS violation FROM loan WHERE loan_id IS NULL
UNION ALL
SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, 'loan_number' AS column_name, 'null_required' AS violation FROM loan WHERE loan_number IS NULL
UNION ALL
SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, 'customer_id' AS column_name, 'null_required' AS violation FROM loan WHERE customer_id IS NULL
UNION ALL
SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, 'product_id' AS column_name, 'null_required' AS violation FROM loan WHERE product_id IS NULL
UNION ALL
SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, 'branch_id' AS column_name, 'null_required' AS violation FROM loan WHERE branch_id IS NULL
UNION ALL
SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, 'loan_status' AS column_name, 'null_required' AS violation FROM loan WHERE loan_status IS NULL
UNION ALL
SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, 'origination_date' AS column_name, 'null_required' AS violation FROM loan WHERE origination_date IS NULL
UNION ALL
SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, 'maturity_date' AS column_name, 'null_required' AS violation FROM loan WHERE maturity_date IS NULL
UNION ALL
SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, 'original_principal' AS column_name, 'null_required' AS violation FROM loan WHERE original_principal IS NULL
UNION ALL
SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, 'current_principal_balance' AS column_name, 'null_required' AS violation FROM loan WHERE current_principal_balance IS NULL
UNION ALL
SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, 'interest_rate' AS column_name, 'null_required' AS violation FROM loan WHERE interest_rate IS NULL
UNION ALL
SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, 'term_months' AS column_name, 'null_required' AS violation FROM loan WHERE term_months IS NULL
UNION ALL
SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, 'loan_number' AS column_name, 'too_long' AS violation FROM loan WHERE length(loan_number) > 20
UNION ALL
SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, 'loan_status' AS column_name, 'too_long' AS violation FROM loan WHERE length(loan_status) > 20
UNION ALL
SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, 'payment_frequency' AS column_name, 'too_long' AS violation FROM loan WHERE length(payment_frequency) > 20
UNION ALL
SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, 'collateral_type' AS column_name, 'too_long' AS violation FROM loan WHERE length(collateral_type) > 50
UNION ALL
SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, 'loan_id' AS column_name, 'too_many_digits' AS violation FROM loan WHERE abs(loan_id) >= 1000000000000
UNION ALL
SELECT DISTINCT 'loan_payment' AS table_name, loan_payment_id AS record_id, 'loan_payment_id' AS column_name, 'null_required' AS violation FROM loan_payment WHERE loan_payment_id IS NULL
UNION ALL
SELECT DISTINCT 'loan_payment' AS table_name, loan_payment_id AS record_id, 'loan_id' AS column_name, 'null_required' AS violation FROM loan_payment WHERE loan_id IS NULL
UNION ALL
SELECT DISTINCT 'loan_payment' AS table_name, loan_payment_id AS record_id, 'scheduled_payment_date' AS column_name, 'null_required' AS violation FROM loan_payment WHERE scheduled_payment_date IS NULL
UNION ALL
SELECT DISTINCT 'loan_payment' AS table_name, loan_payment_id AS record_id, 'payment_status' AS column_name, 'null_required' AS violation FROM loan_payment WHERE payment_status IS NULL
UNION ALL
SELECT DISTINCT 'loan_payment' AS table_name, loan_payment_id AS record_id, 'payment_status' AS column_name, 'too_long' AS violation FROM loan_payment WHERE length(payment_status) > 20
UNION ALL
SELECT DISTINCT 'loan_payment' AS table_name, loan_payment_id AS record_id, 'payment_method' AS column_name, 'too_long' AS violation FROM loan_payment WHERE length(payment_method) > 20
UNION ALL
SELECT DISTINCT 'loan_payment' AS table_name, loan_payment_id AS record_id, 'loan_payment_id' AS column_name, 'too_many_digits' AS violation FROM loan_payment WHERE abs(loan_payment_id) >= 1000000000000000000
