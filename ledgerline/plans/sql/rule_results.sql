-- Business-rule results as DuckDB common table expressions over the raw
-- tables, as of 2026-07-18. Each rule lists the distinct ids of the rows
-- breaking it; an unknown (NULL) predicate does not break a rule.
r_branch AS (
    SELECT DISTINCT 'branch' AS table_name, branch_id AS record_id, rule, category, 'error' AS severity
    FROM (
        SELECT branch_id, 'duplicate_branch_code' AS rule, 'uniqueness' AS category FROM branch
        WHERE branch_code IN (SELECT branch_code FROM branch WHERE branch_code IS NOT NULL
                              GROUP BY branch_code HAVING count(DISTINCT branch_id) > 1)
        UNION ALL SELECT branch_id, 'active_with_close_date', 'consistency' FROM branch
        WHERE branch_status = 'ACTIVE' AND close_date IS NOT NULL
        UNION ALL SELECT branch_id, 'closed_without_close_date', 'completeness' FROM branch
        WHERE branch_status = 'CLOSED' AND close_date IS NULL
        UNION ALL SELECT branch_id, 'close_before_open', 'timeliness' FROM branch
        WHERE close_date < open_date)
),
r_product AS (
    SELECT DISTINCT 'product' AS table_name, product_id AS record_id, rule, category, 'error' AS severity
    FROM (
        SELECT product_id, 'duplicate_product_code' AS rule, 'uniqueness' AS category FROM product
        WHERE product_code IN (SELECT product_code FROM product WHERE product_code IS NOT NULL
                               GROUP BY product_code HAVING count(DISTINCT product_id) > 1)
        UNION ALL SELECT product_id, 'invalid_product_category', 'validity' FROM product
        WHERE product_category NOT IN ('DEPOSIT', 'LOAN')
        UNION ALL SELECT product_id, 'secured_deposit', 'consistency' FROM product
        WHERE product_category = 'DEPOSIT' AND secured_flag
        UNION ALL SELECT product_id, 'expires_before_effective', 'timeliness' FROM product
        WHERE expiration_date < effective_date)
),
r_customer AS (
    SELECT DISTINCT 'bank_customer' AS table_name, customer_id AS record_id, rule, category,
           'error' AS severity
    FROM (
        SELECT customer_id, 'duplicate_customer_number' AS rule, 'uniqueness' AS category
        FROM bank_customer
        WHERE customer_number IN (SELECT customer_number FROM bank_customer
                                  WHERE customer_number IS NOT NULL GROUP BY customer_number
                                  HAVING count(DISTINCT customer_id) > 1)
        UNION ALL SELECT customer_id, 'invalid_customer_type', 'validity' FROM bank_customer
        WHERE customer_type NOT IN ('INDIVIDUAL', 'BUSINESS')
        UNION ALL SELECT customer_id, 'individual_missing_fields', 'completeness' FROM bank_customer
        WHERE customer_type = 'INDIVIDUAL'
          AND (first_name IS NULL OR last_name IS NULL OR date_of_birth IS NULL)
        UNION ALL SELECT customer_id, 'business_missing_name', 'completeness' FROM bank_customer
        WHERE customer_type = 'BUSINESS' AND business_name IS NULL
        UNION ALL SELECT customer_id, 'minor_at_start', 'consistency' FROM bank_customer
        WHERE customer_type = 'INDIVIDUAL'
          AND customer_since_date < date_of_birth + INTERVAL 216 MONTH
        UNION ALL SELECT customer_id, 'since_in_future', 'timeliness' FROM bank_customer
        WHERE customer_since_date > DATE '2026-07-18'
        UNION ALL SELECT customer_id, 'negative_income', 'validity' FROM bank_customer
        WHERE annual_income < 0
        UNION ALL SELECT customer_id, 'invalid_risk_rating', 'validity' FROM bank_customer
        WHERE risk_rating NOT IN ('LOW', 'MEDIUM', 'HIGH'))
),
r_account AS (
    SELECT DISTINCT 'account' AS table_name, account_id AS record_id, rule, category,
           'error' AS severity
    FROM (
        SELECT account_id, 'duplicate_account_number' AS rule, 'uniqueness' AS category FROM account
        WHERE account_number IN (SELECT account_number FROM account WHERE account_number IS NOT NULL
                                 GROUP BY account_number HAVING count(DISTINCT account_id) > 1)
        UNION ALL SELECT account_id, 'no_deposit_product', 'referential_integrity' FROM account
        WHERE product_id IS NOT NULL
          AND product_id NOT IN (SELECT product_id FROM product
                                 WHERE product_category = 'DEPOSIT' AND product_id IS NOT NULL)
        UNION ALL SELECT account_id, 'unknown_branch', 'referential_integrity' FROM account
        WHERE branch_id IS NOT NULL
          AND branch_id NOT IN (SELECT branch_id FROM branch WHERE branch_id IS NOT NULL)
        UNION ALL SELECT account_id, 'open_in_future', 'timeliness' FROM account
        WHERE open_date > DATE '2026-07-18'
        UNION ALL SELECT account_id, 'close_before_open', 'timeliness' FROM account
        WHERE close_date < open_date
        UNION ALL SELECT account_id, 'closed_without_close_date', 'completeness' FROM account
        WHERE account_status = 'CLOSED' AND close_date IS NULL
        UNION ALL SELECT account_id, 'active_with_close_date', 'consistency' FROM account
        WHERE account_status = 'ACTIVE' AND close_date IS NOT NULL
        UNION ALL SELECT account_id, 'negative_interest_rate', 'validity' FROM account
        WHERE interest_rate < 0
        UNION ALL SELECT account_id, 'negative_overdraft_limit', 'validity' FROM account
        WHERE overdraft_limit < 0)
),
r_relationship AS (
    SELECT DISTINCT 'customer_account_relationship' AS table_name, relationship_id AS record_id,
           rule, category, severity
    FROM (
        SELECT relationship_id, 'invalid_relationship_type' AS rule, 'validity' AS category,
               'error' AS severity
        FROM customer_account_relationship
        WHERE relationship_type NOT IN ('PRIMARY_OWNER', 'JOINT_OWNER', 'AUTHORIZED_SIGNER',
                                        'TRUSTEE', 'BENEFICIARY')
        UNION ALL SELECT relationship_id, 'end_before_start', 'timeliness', 'error'
        FROM customer_account_relationship WHERE relationship_end_date < relationship_start_date
        UNION ALL SELECT relationship_id, 'inactive_without_end_date', 'completeness', 'warn'
        FROM customer_account_relationship WHERE NOT active_flag AND relationship_end_date IS NULL)
),
active_owner_rows AS (
    SELECT * FROM customer_account_relationship
    WHERE relationship_type IN ('PRIMARY_OWNER', 'JOINT_OWNER', 'TRUSTEE') AND active_flag
      AND (relationship_end_date IS NULL OR relationship_end_date >= DATE '2026-07-18')
),
r_no_owner AS (
    SELECT DISTINCT 'account' AS table_name, account_id AS record_id, 'no_active_owner' AS rule,
           'consistency' AS category, 'error' AS severity
    FROM account
    WHERE account_status = 'ACTIVE'
      AND account_id NOT IN (SELECT account_id FROM active_owner_rows WHERE account_id IS NOT NULL)
),
r_ownership AS (
    SELECT 'account' AS table_name, account_id AS record_id, 'ownership_not_100' AS rule,
           'consistency' AS category, 'warn' AS severity
    FROM active_owner_rows GROUP BY account_id
    HAVING count(ownership_percentage) > 0 AND sum(coalesce(ownership_percentage, 0)) <> 100
),
r_transaction AS (
    SELECT DISTINCT 'account_transaction' AS table_name, transaction_id AS record_id, rule,
           category, severity
    FROM (
        SELECT transaction_id, 'unknown_account' AS rule, 'referential_integrity' AS category,
               'error' AS severity
        FROM account_transaction
        WHERE account_id IS NOT NULL
          AND account_id NOT IN (SELECT account_id FROM account WHERE account_id IS NOT NULL)
        UNION ALL SELECT transaction_id, 'negative_amount', 'validity', 'error'
        FROM account_transaction WHERE amount < 0
        UNION ALL SELECT transaction_id, 'sign_mismatch', 'consistency', 'error'
        FROM account_transaction
        WHERE (debit_credit_indicator = 'CREDIT' AND signed_amount < 0)
           OR (debit_credit_indicator = 'DEBIT' AND signed_amount > 0)
        UNION ALL SELECT transaction_id, 'invalid_transaction_status', 'validity', 'error'
        FROM account_transaction
        WHERE transaction_status NOT IN ('POSTED', 'PENDING', 'REVERSED', 'REJECTED')
        UNION ALL SELECT transaction_id, 'posted_without_timestamp', 'completeness', 'error'
        FROM account_transaction WHERE transaction_status = 'POSTED' AND posted_ts IS NULL
        UNION ALL SELECT transaction_id, 'branch_channel_without_branch', 'referential_integrity',
               'warn'
        FROM account_transaction
        WHERE transaction_channel = 'BRANCH'
          AND (branch_id IS NULL
               OR branch_id NOT IN (SELECT branch_id FROM branch WHERE branch_id IS NOT NULL))
        UNION ALL SELECT transaction_id, 'posted_before_transaction', 'timeliness', 'warn'
        FROM account_transaction WHERE CAST(posted_ts AS DATE) < transaction_date)
),
r_loan AS (
    SELECT DISTINCT 'loan' AS table_name, loan_id AS record_id, rule, category, severity
    FROM (
        SELECT loan_id, 'duplicate_loan_number' AS rule, 'uniqueness' AS category,
               'error' AS severity
        FROM loan
        WHERE loan_number IN (SELECT loan_number FROM loan WHERE loan_number IS NOT NULL
                              GROUP BY loan_number HAVING count(DISTINCT loan_id) > 1)
        UNION ALL SELECT loan_id, 'no_loan_product', 'referential_integrity', 'error' FROM loan
        WHERE product_id IS NOT NULL
          AND product_id NOT IN (SELECT product_id FROM product
                                 WHERE product_category = 'LOAN' AND product_id IS NOT NULL)
        UNION ALL SELECT loan_id, 'unknown_customer', 'referential_integrity', 'error' FROM loan
        WHERE customer_id IS NOT NULL
          AND customer_id NOT IN (SELECT customer_id FROM bank_customer WHERE customer_id IS NOT NULL)
        UNION ALL SELECT loan_id, 'unknown_branch', 'referential_integrity', 'error' FROM loan
        WHERE branch_id IS NOT NULL
          AND branch_id NOT IN (SELECT branch_id FROM branch WHERE branch_id IS NOT NULL)
        UNION ALL SELECT loan_id, 'maturity_not_after_origination', 'timeliness', 'error' FROM loan
        WHERE origination_date >= maturity_date
        UNION ALL SELECT loan_id, 'non_positive_principal', 'validity', 'error' FROM loan
        WHERE original_principal <= 0
        UNION ALL SELECT loan_id, 'negative_balance', 'validity', 'error' FROM loan
        WHERE current_principal_balance < 0
        UNION ALL SELECT loan_id, 'negative_interest_rate', 'validity', 'error' FROM loan
        WHERE interest_rate < 0
        UNION ALL SELECT loan_id, 'non_positive_term', 'validity', 'error' FROM loan
        WHERE term_months <= 0
        UNION ALL SELECT loan_id, 'balance_above_principal', 'consistency', 'warn' FROM loan
        WHERE current_principal_balance > original_principal
        UNION ALL SELECT loan_id, 'paid_off_with_balance', 'consistency', 'error' FROM loan
        WHERE loan_status = 'PAID_OFF' AND current_principal_balance > 0
        UNION ALL SELECT loan_id, 'current_past_due', 'consistency', 'warn' FROM loan
        WHERE loan_status = 'CURRENT' AND days_past_due > 0
        UNION ALL SELECT loan_id, 'delinquent_not_past_due', 'consistency', 'error' FROM loan
        WHERE loan_status = 'DELINQUENT' AND days_past_due <= 0
        UNION ALL SELECT l.loan_id, 'unsecured_collateral_mismatch', 'consistency', 'warn'
        FROM loan l JOIN product p ON l.product_id = p.product_id
        WHERE NOT p.secured_flag AND l.collateral_type IS NOT NULL
          AND l.collateral_type <> 'UNSECURED')
),
r_payment AS (
    SELECT DISTINCT 'loan_payment' AS table_name, loan_payment_id AS record_id, rule, category,
           severity
    FROM (
        SELECT loan_payment_id, 'unknown_loan' AS rule, 'referential_integrity' AS category,
               'error' AS severity
        FROM loan_payment
        WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loan WHERE loan_id IS NOT NULL)
        UNION ALL SELECT loan_payment_id, 'negative_scheduled_amount', 'validity', 'error'
        FROM loan_payment WHERE scheduled_amount < 0
        UNION ALL SELECT loan_payment_id, 'negative_total', 'validity', 'warn'
        FROM loan_payment WHERE total_payment_amount < 0
        UNION ALL SELECT loan_payment_id, 'components_not_sum', 'consistency', 'error'
        FROM loan_payment
        WHERE total_payment_amount IS NOT NULL
          AND coalesce(principal_amount, 0) + coalesce(interest_amount, 0)
              + coalesce(fee_amount, 0) <> total_payment_amount
        UNION ALL SELECT loan_payment_id, 'paid_without_actual_date', 'completeness', 'error'
        FROM loan_payment WHERE payment_status = 'PAID' AND actual_payment_date IS NULL
        UNION ALL SELECT loan_payment_id, 'missed_with_payment', 'consistency', 'warn'
        FROM loan_payment WHERE payment_status = 'MISSED' AND total_payment_amount > 0
        UNION ALL SELECT loan_payment_id, 'invalid_payment_status', 'validity', 'error'
        FROM loan_payment
        WHERE payment_status NOT IN ('SCHEDULED', 'PAID', 'PARTIAL', 'LATE', 'MISSED', 'REVERSED'))
),
all_rule_results AS (
    SELECT * FROM r_branch UNION ALL SELECT * FROM r_product UNION ALL SELECT * FROM r_customer
    UNION ALL SELECT * FROM r_account UNION ALL SELECT * FROM r_relationship
    UNION ALL SELECT * FROM r_no_owner UNION ALL SELECT * FROM r_ownership
    UNION ALL SELECT * FROM r_transaction UNION ALL SELECT * FROM r_loan
    UNION ALL SELECT * FROM r_payment
)
