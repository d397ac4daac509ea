-- Staged models as DuckDB common table expressions (no leading WITH).
stg_branch AS (
    SELECT branch_id, trim(branch_name, ' ') AS branch_name, trim(city, ' ') AS city,
           trim(state_code, ' ') AS state, postal_code AS zip_code, open_date, branch_status
    FROM branch
),
stg_product AS (
    SELECT product_id, upper(trim(product_code, ' ')) AS product_code,
           trim(product_name, ' ') AS product_name,
           upper(trim(product_category, ' ')) AS product_category,
           upper(trim(product_type, ' ')) AS product_type,
           interest_bearing_flag, secured_flag, active_flag, effective_date, expiration_date,
           created_ts, updated_ts
    FROM product
),
stg_customer AS (
    SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
           lower(trim(email_address, ' ')) AS email, trim(phone_number, ' ') AS phone_number,
           strftime(date_of_birth, '%Y-%m-%d') AS date_of_birth,
           CAST(created_ts AS DATE) AS created_date, primary_branch_id AS branch_id,
           customer_status
    FROM bank_customer
),
stg_account AS (
    SELECT account_id, trim(account_number, ' ') AS account_number, product_id, branch_id,
           upper(trim(account_status, ' ')) AS account_status, open_date, close_date,
           current_balance, available_balance, interest_rate, overdraft_limit,
           last_activity_date, trim(statement_cycle, ' ') AS statement_cycle, created_ts, updated_ts
    FROM account
),
stg_customer_account_relationship AS (
    SELECT relationship_id, customer_id, account_id, relationship_type, ownership_percentage,
           relationship_start_date, relationship_end_date, active_flag, created_ts, updated_ts
    FROM customer_account_relationship
),
stg_account_transaction AS (
    SELECT transaction_id, account_id, transaction_date, posted_ts,
           upper(trim(transaction_type, ' ')) AS transaction_type,
           upper(trim(transaction_channel, ' ')) AS transaction_channel,
           upper(trim(debit_credit_indicator, ' ')) AS debit_credit_indicator,
           amount, signed_amount, trim(description, ' ') AS transaction_description,
           upper(trim(merchant_name, ' ')) AS merchant_name, branch_id,
           trim(reference_number, ' ') AS reference_number,
           upper(trim(transaction_status, ' ')) AS transaction_status, created_ts
    FROM account_transaction
),
stg_loan AS (
    SELECT loan_id, trim(loan_number, ' ') AS loan_number, customer_id, product_id, branch_id,
           upper(trim(loan_status, ' ')) AS loan_status, origination_date, maturity_date,
           original_principal, current_principal_balance, interest_rate, term_months,
           upper(trim(payment_frequency, ' ')) AS payment_frequency, next_payment_date,
           days_past_due, upper(trim(collateral_type, ' ')) AS collateral_type,
           created_ts, updated_ts
    FROM loan
),
stg_loan_payment AS (
    SELECT loan_payment_id, loan_id, scheduled_payment_date, actual_payment_date,
           scheduled_amount, total_payment_amount, principal_amount, interest_amount, fee_amount,
           upper(trim(payment_status, ' ')) AS payment_status,
           upper(trim(payment_method, ' ')) AS payment_method, created_ts, updated_ts
    FROM loan_payment
)
