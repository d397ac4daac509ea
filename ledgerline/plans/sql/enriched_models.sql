-- Summaries, metrics, intermediate views and marts as DuckDB common table
-- expressions over the staged ones, computed as of 2026-07-18. Month counts
-- are calendar boundaries; money ratios round half up on integer cents.
account_relationship_summary AS (
    SELECT account_id,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customer_count,
           CAST(count(DISTINCT CASE WHEN active_flag AND (relationship_end_date IS NULL
                    OR relationship_end_date >= DATE '2026-07-18') THEN customer_id END) AS BIGINT)
               AS active_customer_count,
           CAST(sum(CASE WHEN active_flag AND (relationship_end_date IS NULL
                    OR relationship_end_date >= DATE '2026-07-18')
                    THEN coalesce(ownership_percentage, 0) ELSE 0 END) AS DECIMAL(15,2))
               AS active_ownership_percentage,
           min(relationship_start_date) AS earliest_relationship_start_date,
           max(relationship_start_date) AS latest_relationship_start_date
    FROM stg_customer_account_relationship GROUP BY account_id
),
customer_relationship_summary AS (
    SELECT customer_id,
           CAST(count(DISTINCT account_id) AS BIGINT) AS total_account_count,
           CAST(count(DISTINCT CASE WHEN active_flag THEN account_id END) AS BIGINT)
               AS active_account_count,
           CAST(sum(coalesce(ownership_percentage, 0)) AS DECIMAL(15,2)) AS total_ownership_percentage,
           min(relationship_start_date) AS first_relationship_date,
           max(relationship_start_date) AS latest_relationship_date,
           max(relationship_end_date) AS latest_relationship_end_date
    FROM stg_customer_account_relationship GROUP BY customer_id
),
loan_payment_summary AS (
    SELECT loan_id,
           CAST(count(*) AS BIGINT) AS scheduled_payment_count,
           CAST(count(*) FILTER (WHERE payment_status = 'PAID') AS BIGINT) AS paid_payment_count,
           CAST(count(*) FILTER (WHERE payment_status = 'PARTIAL') AS BIGINT) AS partial_payment_count,
           CAST(count(*) FILTER (WHERE payment_status IN ('MISSED', 'FAILED')) AS BIGINT)
               AS failed_payment_count,
           CAST(count(*) FILTER (WHERE payment_status = 'REVERSED') AS BIGINT) AS reversed_payment_count,
           CAST(count(*) FILTER (WHERE actual_payment_date > scheduled_payment_date) AS BIGINT)
               AS late_payment_count,
           CAST(sum(coalesce(scheduled_amount, 0)) AS DECIMAL(28,2)) AS total_scheduled_payment_amount,
           CAST(sum(coalesce(total_payment_amount, 0)) AS DECIMAL(28,2)) AS total_payment_amount,
           CAST(sum(coalesce(principal_amount, 0)) AS DECIMAL(28,2)) AS total_principal_paid,
           CAST(sum(coalesce(interest_amount, 0)) AS DECIMAL(28,2)) AS total_interest_paid,
           CAST(sum(coalesce(fee_amount, 0)) AS DECIMAL(28,2)) AS total_fee_paid,
           min(scheduled_payment_date) AS first_scheduled_payment_date,
           max(scheduled_payment_date) AS latest_scheduled_payment_date,
           max(actual_payment_date) AS latest_actual_payment_date
    FROM stg_loan_payment GROUP BY loan_id
),
account_metrics AS (
    SELECT a.account_id,
           CAST(date_diff('day', a.open_date, coalesce(a.close_date, DATE '2026-07-18')) AS INTEGER)
               AS account_age_days,
           CAST(12 * (year(coalesce(a.close_date, DATE '2026-07-18')) - year(a.open_date))
                + month(coalesce(a.close_date, DATE '2026-07-18')) - month(a.open_date) AS INTEGER)
               AS account_age_months,
           a.close_date IS NULL AS open_account_flag,
           coalesce(a.current_balance < 0, false) AS negative_balance_flag,
           coalesce(a.overdraft_limit IS NOT NULL AND a.current_balance < -a.overdraft_limit, false)
               AS overdraft_limit_exceeded_flag,
           coalesce(s.active_customer_count, 0) > 1 AS joint_account_flag,
           CAST(date_diff('day', a.last_activity_date, DATE '2026-07-18') AS INTEGER)
               AS days_since_last_activity,
           CASE WHEN a.last_activity_date IS NULL THEN 'UNKNOWN'
                WHEN date_diff('day', a.last_activity_date, DATE '2026-07-18') <= 30 THEN 'ACTIVE_30_DAYS'
                WHEN date_diff('day', a.last_activity_date, DATE '2026-07-18') <= 90 THEN 'ACTIVE_31_90_DAYS'
                WHEN date_diff('day', a.last_activity_date, DATE '2026-07-18') <= 180 THEN 'INACTIVE_91_180_DAYS'
                ELSE 'INACTIVE_OVER_180_DAYS' END AS account_activity_status
    FROM stg_account a LEFT JOIN account_relationship_summary s USING (account_id)
),
int_account AS (
    SELECT a.account_id, a.account_number, a.product_id, p.product_code, p.product_name,
           p.product_category, p.product_type, p.interest_bearing_flag, p.secured_flag,
           p.active_flag AS product_active_flag, a.branch_id, b.branch_name, a.account_status,
           a.open_date, a.close_date, a.current_balance, a.available_balance, a.interest_rate,
           a.overdraft_limit, a.last_activity_date, a.statement_cycle,
           coalesce(s.total_customer_count, 0) AS total_customer_count,
           coalesce(s.active_customer_count, 0) AS active_customer_count,
           CAST(coalesce(s.active_ownership_percentage, 0) AS DECIMAL(15,2)) AS active_ownership_percentage,
           s.earliest_relationship_start_date, s.latest_relationship_start_date,
           m.account_age_days, m.account_age_months, m.open_account_flag, m.negative_balance_flag,
           m.overdraft_limit_exceeded_flag, m.joint_account_flag, m.days_since_last_activity,
           m.account_activity_status, a.created_ts AS account_created_ts,
           a.updated_ts AS account_updated_ts
    FROM stg_account a
    JOIN stg_product p USING (product_id)
    JOIN stg_branch b ON a.branch_id = b.branch_id
    LEFT JOIN account_relationship_summary s ON a.account_id = s.account_id
    JOIN account_metrics m ON a.account_id = m.account_id
),
dim_account AS (
    SELECT account_id, account_number, product_id, product_code, product_name, product_category,
           product_type, interest_bearing_flag, secured_flag, product_active_flag, branch_id,
           branch_name, account_status, open_date, close_date, interest_rate, overdraft_limit,
           statement_cycle, total_customer_count, active_customer_count,
           active_ownership_percentage, joint_account_flag, account_age_days, account_age_months,
           open_account_flag, negative_balance_flag, overdraft_limit_exceeded_flag,
           last_activity_date, days_since_last_activity, account_activity_status,
           account_created_ts, account_updated_ts
    FROM int_account
),
transaction_measures AS (
    SELECT t.*,
           CAST(date_trunc('month', t.transaction_date) AS DATE) AS transaction_month,
           CAST(date_trunc('quarter', t.transaction_date) AS DATE) AS transaction_quarter,
           CAST(year(t.transaction_date) AS INTEGER) AS transaction_year,
           CAST(month(t.transaction_date) AS INTEGER) AS transaction_month_number,
           strftime(t.transaction_date, '%a') AS transaction_day_name,
           coalesce(isodow(t.transaction_date) >= 6, false) AS weekend_flag,
           CASE WHEN t.transaction_type IN ('ATM_WITHDRAWAL', 'ATM_DEPOSIT') THEN 'ATM'
                WHEN t.transaction_type IN ('ACH_CREDIT', 'ACH_DEBIT', 'PAYROLL') THEN 'ACH'
                WHEN t.transaction_type IN ('POS_PURCHASE', 'POS_REFUND') THEN 'CARD'
                WHEN t.transaction_type IN ('WIRE_IN', 'WIRE_OUT') THEN 'WIRE'
                WHEN t.transaction_type IN ('TRANSFER', 'ONLINE_TRANSFER') THEN 'TRANSFER'
                WHEN t.transaction_type IN ('CHECK', 'MOBILE_DEPOSIT') THEN 'CHECK_DEPOSIT'
                WHEN t.transaction_type = 'FEE' THEN 'FEE'
                WHEN t.transaction_type = 'INTEREST' THEN 'INTEREST'
                ELSE 'OTHER' END AS transaction_category,
           CAST(CASE WHEN t.debit_credit_indicator = 'CREDIT' THEN t.amount ELSE 0 END AS DECIMAL(18,2))
               AS credit_amount,
           CAST(CASE WHEN t.debit_credit_indicator = 'DEBIT' THEN t.amount ELSE 0 END AS DECIMAL(18,2))
               AS debit_amount,
           CAST(CASE WHEN t.debit_credit_indicator = 'CREDIT' THEN 1 ELSE 0 END AS INTEGER)
               AS credit_transaction_count,
           CAST(CASE WHEN t.debit_credit_indicator = 'DEBIT' THEN 1 ELSE 0 END AS INTEGER)
               AS debit_transaction_count,
           coalesce(t.transaction_status = 'POSTED', false) AS posted_flag,
           coalesce(t.transaction_status IN ('RETURNED', 'REVERSED', 'FAILED'), false)
               AS exception_transaction_flag,
           coalesce(t.transaction_type = 'FEE', false) AS fee_transaction_flag
    FROM stg_account_transaction t
),
int_account_transaction AS (
    SELECT t.transaction_id, t.account_id, a.account_number, a.product_id,
           a.branch_id AS account_branch_id, a.account_status, a.open_date AS account_open_date,
           a.close_date AS account_close_date, a.current_balance, a.available_balance,
           a.interest_rate AS account_interest_rate, a.overdraft_limit, a.last_activity_date,
           a.statement_cycle, p.product_code, p.product_name, p.product_category, p.product_type,
           p.interest_bearing_flag, p.active_flag AS product_active_flag,
           a.branch_id AS account_branch_code, ab.branch_name AS account_branch_name,
           t.transaction_date, t.posted_ts, t.transaction_type, t.transaction_channel,
           t.debit_credit_indicator, t.amount, t.signed_amount, t.transaction_description,
           t.merchant_name, t.branch_id AS transaction_branch_id, t.reference_number,
           t.transaction_status, tb.branch_id AS transaction_branch_code,
           tb.branch_name AS transaction_branch_name, t.transaction_month, t.transaction_quarter,
           t.transaction_year, t.transaction_month_number, t.transaction_day_name, t.weekend_flag,
           t.transaction_category, t.credit_amount, t.debit_amount, t.credit_transaction_count,
           t.debit_transaction_count, t.posted_flag, t.exception_transaction_flag,
           t.fee_transaction_flag, t.created_ts AS transaction_created_ts
    FROM transaction_measures t
    JOIN stg_account a ON t.account_id = a.account_id
    JOIN stg_product p ON a.product_id = p.product_id
    JOIN stg_branch ab ON a.branch_id = ab.branch_id
    LEFT JOIN stg_branch tb ON t.branch_id = tb.branch_id
),
fct_account_transaction AS (
    SELECT transaction_id, account_id, product_id, account_branch_id, transaction_branch_id,
           transaction_date, posted_ts, transaction_month, transaction_quarter, transaction_year,
           transaction_month_number, transaction_day_name, weekend_flag, transaction_type,
           transaction_category, transaction_channel, debit_credit_indicator, transaction_status,
           amount, signed_amount, credit_amount, debit_amount, credit_transaction_count,
           debit_transaction_count, transaction_description, merchant_name, reference_number,
           posted_flag, exception_transaction_flag, fee_transaction_flag, transaction_created_ts
    FROM int_account_transaction
),
loan_metrics AS (
    SELECT l.loan_id,
           CAST(date_diff('day', l.origination_date, DATE '2026-07-18') AS INTEGER) AS loan_age_days,
           CAST(12 * (2026 - year(l.origination_date)) + 7 - month(l.origination_date) AS INTEGER)
               AS loan_age_months,
           CAST(12 * (year(l.maturity_date) - 2026) + month(l.maturity_date) - 7 AS INTEGER)
               AS remaining_term_months,
           CAST(l.original_principal - l.current_principal_balance AS DECIMAL(18,2))
               AS principal_reduction_amount,
           CASE WHEN l.original_principal <> 0 THEN CAST(
               sign(l.current_principal_balance) * sign(l.original_principal)
               * ((abs(CAST(l.current_principal_balance * 100 AS HUGEINT)) * 200000000
                   + abs(CAST(l.original_principal * 100 AS HUGEINT)))
                  // (2 * abs(CAST(l.original_principal * 100 AS HUGEINT))))
               * CAST(0.00000001 AS DECIMAL(9,8)) AS DECIMAL(18,8)) END AS remaining_principal_ratio,
           CASE WHEN l.original_principal <> 0 THEN CAST(
               sign(l.original_principal - l.current_principal_balance) * sign(l.original_principal)
               * ((abs(CAST((l.original_principal - l.current_principal_balance) * 100 AS HUGEINT))
                   * 200000000 + abs(CAST(l.original_principal * 100 AS HUGEINT)))
                  // (2 * abs(CAST(l.original_principal * 100 AS HUGEINT))))
               * CAST(0.00000001 AS DECIMAL(9,8)) AS DECIMAL(18,8)) END AS principal_paid_ratio,
           CAST(l.interest_rate * 100 AS DECIMAL(12,6)) AS interest_rate_percent,
           CASE WHEN l.days_past_due IS NULL OR l.days_past_due = 0 THEN 'CURRENT'
                WHEN l.days_past_due BETWEEN 1 AND 29 THEN '1_29_DAYS'
                WHEN l.days_past_due BETWEEN 30 AND 59 THEN '30_59_DAYS'
                WHEN l.days_past_due BETWEEN 60 AND 89 THEN '60_89_DAYS'
                WHEN l.days_past_due >= 90 THEN '90_PLUS_DAYS'
                ELSE 'UNKNOWN' END AS delinquency_bucket,
           coalesce(l.loan_status = 'ACTIVE', false) AS active_loan_flag,
           coalesce(l.loan_status = 'PAID_OFF', false) AS paid_off_flag,
           coalesce(l.loan_status = 'CHARGED_OFF', false) AS charged_off_flag,
           coalesce(l.days_past_due > 0, false) AS delinquent_flag,
           coalesce(l.maturity_date < DATE '2026-07-18' AND l.current_principal_balance > 0, false)
               AS matured_with_balance_flag,
           CASE WHEN s.scheduled_payment_count > 0 THEN CAST(
               ((CAST(s.late_payment_count AS HUGEINT) * 2000000 + s.scheduled_payment_count)
                // (2 * s.scheduled_payment_count)) * CAST(0.000001 AS DECIMAL(7,6))
               AS DECIMAL(18,6)) END AS late_payment_ratio
    FROM stg_loan l LEFT JOIN loan_payment_summary s USING (loan_id)
),
loan_parties AS (
    SELECT l.*, c.customer_id AS customer_number, c.first_name, c.last_name,
           c.first_name || ' ' || c.last_name AS customer_name, p.product_code, p.product_name,
           p.product_category, p.product_type, p.interest_bearing_flag, p.secured_flag,
           p.active_flag AS product_active_flag, b.branch_name
    FROM stg_loan l
    JOIN stg_customer c ON l.customer_id = c.customer_id
    JOIN stg_product p ON l.product_id = p.product_id
    JOIN stg_branch b ON l.branch_id = b.branch_id
),
int_loan AS (
    SELECT l.loan_id, l.loan_number, l.customer_id, l.customer_number, l.first_name, l.last_name,
           l.customer_name, l.product_id, l.product_code, l.product_name, l.product_category,
           l.product_type, l.interest_bearing_flag, l.secured_flag, l.product_active_flag,
           l.branch_id, l.branch_name, l.loan_status, l.origination_date, l.maturity_date,
           l.original_principal, l.current_principal_balance, l.interest_rate, l.term_months,
           l.payment_frequency, l.next_payment_date, l.days_past_due, l.collateral_type,
           coalesce(s.scheduled_payment_count, 0) AS scheduled_payment_count,
           coalesce(s.paid_payment_count, 0) AS paid_payment_count,
           coalesce(s.partial_payment_count, 0) AS partial_payment_count,
           coalesce(s.failed_payment_count, 0) AS failed_payment_count,
           coalesce(s.reversed_payment_count, 0) AS reversed_payment_count,
           coalesce(s.late_payment_count, 0) AS late_payment_count,
           CAST(coalesce(s.total_scheduled_payment_amount, 0) AS DECIMAL(28,2)) AS total_scheduled_payment_amount,
           CAST(coalesce(s.total_payment_amount, 0) AS DECIMAL(28,2)) AS total_payment_amount,
           CAST(coalesce(s.total_principal_paid, 0) AS DECIMAL(28,2)) AS total_principal_paid,
           CAST(coalesce(s.total_interest_paid, 0) AS DECIMAL(28,2)) AS total_interest_paid,
           CAST(coalesce(s.total_fee_paid, 0) AS DECIMAL(28,2)) AS total_fee_paid,
           s.first_scheduled_payment_date, s.latest_scheduled_payment_date,
           s.latest_actual_payment_date, m.loan_age_days, m.loan_age_months,
           m.remaining_term_months, m.principal_reduction_amount, m.remaining_principal_ratio,
           m.principal_paid_ratio, m.interest_rate_percent, m.delinquency_bucket,
           m.active_loan_flag, m.paid_off_flag, m.charged_off_flag, m.delinquent_flag,
           m.matured_with_balance_flag, m.late_payment_ratio, l.created_ts AS loan_created_ts,
           l.updated_ts AS loan_updated_ts
    FROM loan_parties l
    LEFT JOIN loan_payment_summary s ON l.loan_id = s.loan_id
    JOIN loan_metrics m ON l.loan_id = m.loan_id
),
dim_loan AS (
    SELECT loan_id, loan_number, customer_id, customer_number, first_name, last_name,
           customer_name, product_id, product_code, product_name, product_category, product_type,
           interest_bearing_flag, secured_flag, product_active_flag, branch_id, branch_name,
           loan_status, origination_date, maturity_date, original_principal,
           current_principal_balance, interest_rate, interest_rate_percent, term_months,
           remaining_term_months, payment_frequency, next_payment_date, days_past_due,
           collateral_type, principal_reduction_amount, remaining_principal_ratio,
           principal_paid_ratio, delinquency_bucket, scheduled_payment_count, paid_payment_count,
           partial_payment_count, failed_payment_count, reversed_payment_count,
           late_payment_count, total_scheduled_payment_amount, total_payment_amount,
           total_principal_paid, total_interest_paid, total_fee_paid,
           first_scheduled_payment_date, latest_scheduled_payment_date,
           latest_actual_payment_date, loan_age_days, loan_age_months, late_payment_ratio,
           active_loan_flag, paid_off_flag, charged_off_flag, delinquent_flag,
           matured_with_balance_flag, loan_created_ts, loan_updated_ts
    FROM int_loan
),
payment_metrics AS (
    SELECT p.*,
           CAST(date_trunc('month', p.scheduled_payment_date) AS DATE) AS scheduled_payment_month,
           CAST(date_trunc('month', p.actual_payment_date) AS DATE) AS actual_payment_month,
           CAST(year(p.scheduled_payment_date) AS INTEGER) AS scheduled_payment_year,
           CAST(month(p.scheduled_payment_date) AS INTEGER) AS scheduled_payment_month_number,
           CAST(date_diff('day', p.scheduled_payment_date, p.actual_payment_date) AS INTEGER)
               AS payment_days_from_due_date,
           coalesce(p.actual_payment_date > p.scheduled_payment_date, false) AS late_payment_flag,
           coalesce(p.actual_payment_date < p.scheduled_payment_date, false) AS early_payment_flag,
           coalesce(p.actual_payment_date = p.scheduled_payment_date, false) AS on_time_payment_flag,
           CAST(coalesce(p.total_payment_amount, 0) - coalesce(p.scheduled_amount, 0) AS DECIMAL(18,2))
               AS payment_variance_amount,
           CAST(coalesce(p.principal_amount, 0) + coalesce(p.interest_amount, 0)
                + coalesce(p.fee_amount, 0) AS DECIMAL(18,2)) AS calculated_payment_amount,
           CAST(coalesce(p.total_payment_amount, 0) - (coalesce(p.principal_amount, 0)
                + coalesce(p.interest_amount, 0) + coalesce(p.fee_amount, 0)) AS DECIMAL(18,2))
               AS payment_allocation_variance,
           CASE WHEN p.total_payment_amount <> 0 THEN CAST(
               sign(coalesce(p.principal_amount, 0)) * sign(p.total_payment_amount)
               * ((abs(CAST(coalesce(p.principal_amount, 0) * 100 AS HUGEINT)) * 200000000
                   + abs(CAST(p.total_payment_amount * 100 AS HUGEINT)))
                  // (2 * abs(CAST(p.total_payment_amount * 100 AS HUGEINT))))
               * CAST(0.00000001 AS DECIMAL(9,8)) AS DECIMAL(18,8)) END AS principal_payment_ratio,
           CASE WHEN p.total_payment_amount <> 0 THEN CAST(
               sign(coalesce(p.interest_amount, 0)) * sign(p.total_payment_amount)
               * ((abs(CAST(coalesce(p.interest_amount, 0) * 100 AS HUGEINT)) * 200000000
                   + abs(CAST(p.total_payment_amount * 100 AS HUGEINT)))
                  // (2 * abs(CAST(p.total_payment_amount * 100 AS HUGEINT))))
               * CAST(0.00000001 AS DECIMAL(9,8)) AS DECIMAL(18,8)) END AS interest_payment_ratio,
           CASE WHEN p.total_payment_amount <> 0 THEN CAST(
               sign(coalesce(p.fee_amount, 0)) * sign(p.total_payment_amount)
               * ((abs(CAST(coalesce(p.fee_amount, 0) * 100 AS HUGEINT)) * 200000000
                   + abs(CAST(p.total_payment_amount * 100 AS HUGEINT)))
                  // (2 * abs(CAST(p.total_payment_amount * 100 AS HUGEINT))))
               * CAST(0.00000001 AS DECIMAL(9,8)) AS DECIMAL(18,8)) END AS fee_payment_ratio,
           coalesce(p.payment_status = 'PAID', false) AS paid_flag,
           coalesce(p.payment_status = 'PARTIAL', false) AS partial_payment_flag,
           coalesce(p.payment_status IN ('MISSED', 'FAILED'), false) AS payment_failure_flag,
           coalesce(p.payment_status = 'REVERSED', false) AS reversed_payment_flag,
           coalesce(p.actual_payment_date IS NULL AND p.scheduled_payment_date < DATE '2026-07-18'
                    AND p.payment_status NOT IN ('PAID', 'REVERSED'), false) AS overdue_payment_flag
    FROM stg_loan_payment p
),
int_loan_payment AS (
    SELECT p.loan_payment_id, p.loan_id, l.loan_number, l.customer_id, l.product_id, l.branch_id,
           l.loan_status, l.origination_date, l.maturity_date, l.original_principal,
           l.current_principal_balance, l.interest_rate, l.term_months, l.payment_frequency,
           l.next_payment_date, l.days_past_due AS loan_days_past_due, l.collateral_type,
           l.customer_number, l.first_name, l.last_name, l.customer_name, l.product_code,
           l.product_name, l.product_category, l.product_type, l.secured_flag, l.branch_name,
           p.scheduled_payment_date, p.actual_payment_date, p.scheduled_amount,
           p.total_payment_amount, p.principal_amount, p.interest_amount, p.fee_amount,
           p.payment_status, p.payment_method, p.scheduled_payment_month, p.actual_payment_month,
           p.scheduled_payment_year, p.scheduled_payment_month_number,
           p.payment_days_from_due_date, p.late_payment_flag, p.early_payment_flag,
           p.on_time_payment_flag, p.payment_variance_amount, p.calculated_payment_amount,
           p.payment_allocation_variance, p.principal_payment_ratio, p.interest_payment_ratio,
           p.fee_payment_ratio, p.paid_flag, p.partial_payment_flag, p.payment_failure_flag,
           p.reversed_payment_flag, p.overdue_payment_flag, p.created_ts AS payment_created_ts,
           p.updated_ts AS payment_updated_ts
    FROM payment_metrics p JOIN loan_parties l ON p.loan_id = l.loan_id
),
fct_loan_payment AS (
    SELECT loan_payment_id, loan_id, customer_id, product_id, branch_id, scheduled_payment_date,
           actual_payment_date, scheduled_payment_month, actual_payment_month,
           scheduled_payment_year, scheduled_payment_month_number, payment_status,
           payment_method, scheduled_amount, total_payment_amount, principal_amount,
           interest_amount, fee_amount, calculated_payment_amount, payment_variance_amount,
           payment_allocation_variance, principal_payment_ratio, interest_payment_ratio,
           fee_payment_ratio, payment_days_from_due_date, late_payment_flag, early_payment_flag,
           on_time_payment_flag, paid_flag, partial_payment_flag, payment_failure_flag,
           reversed_payment_flag, overdue_payment_flag, payment_created_ts, payment_updated_ts
    FROM int_loan_payment
),
dim_customer AS (
    SELECT c.customer_id, c.first_name, c.last_name, c.first_name || ' ' || c.last_name AS customer_name,
           c.email, c.phone_number, c.date_of_birth, c.created_date, c.branch_id, b.branch_name,
           c.customer_status,
           coalesce(s.total_account_count, 0) AS total_account_count,
           coalesce(s.active_account_count, 0) AS active_account_count,
           CAST(coalesce(s.total_ownership_percentage, 0) AS DECIMAL(15,2)) AS total_ownership_percentage,
           s.first_relationship_date, s.latest_relationship_date, s.latest_relationship_end_date,
           CAST(2026 - year(CAST(c.date_of_birth AS DATE)) AS INTEGER) AS customer_age,
           CAST(date_diff('day', c.created_date, DATE '2026-07-18') AS INTEGER) AS customer_tenure_days,
           CAST(12 * (2026 - year(c.created_date)) + 7 - month(c.created_date) AS INTEGER)
               AS customer_tenure_months,
           CASE WHEN c.date_of_birth IS NULL THEN 'UNKNOWN'
                WHEN 2026 - year(CAST(c.date_of_birth AS DATE)) < 18 THEN 'MINOR'
                WHEN 2026 - year(CAST(c.date_of_birth AS DATE)) <= 29 THEN '18-29'
                WHEN 2026 - year(CAST(c.date_of_birth AS DATE)) <= 44 THEN '30-44'
                WHEN 2026 - year(CAST(c.date_of_birth AS DATE)) <= 59 THEN '45-59'
                ELSE '60+' END AS age_group,
           coalesce(s.active_account_count, 0) > 1 AS multi_account_customer_flag,
           coalesce(c.customer_status = 'ACTIVE', false) AS active_customer_flag
    FROM stg_customer c
    LEFT JOIN stg_branch b ON c.branch_id = b.branch_id
    LEFT JOIN customer_relationship_summary s ON c.customer_id = s.customer_id
)
