SELECT account_id, account_number, product_code, branch_name, account_status, last_activity_date,
       days_since_last_activity, account_activity_status, active_customer_count
FROM dim_account
WHERE open_account_flag AND account_activity_status IN ('INACTIVE_OVER_180_DAYS', 'UNKNOWN')
