, used AS (
  SELECT DISTINCT transaction_id, account_id, transaction_date, amount,
    upper(trim(debit_credit_indicator, ' ')) AS direction
  FROM account_transaction
  WHERE upper(trim(transaction_status, ' ')) = 'POSTED'
    AND upper(trim(transaction_type, ' ')) NOT IN ('FEE', 'INTEREST')),
resumed AS (
  SELECT account_id, transaction_date AS reactivation_date,
    lag(transaction_date) OVER (PARTITION BY account_id ORDER BY transaction_date) AS previous_activity_date
  FROM (SELECT DISTINCT account_id, transaction_date FROM used)
  QUALIFY transaction_date - previous_activity_date > 180)
SELECT r.account_id, r.reactivation_date, r.previous_activity_date,
  CAST(r.reactivation_date - r.previous_activity_date AS INTEGER) AS quiet_days,
  count(*) AS transaction_count,
  CAST(coalesce(sum(u.amount) FILTER (u.direction = 'CREDIT'), 0) AS DECIMAL(28,2)) AS credit_amount,
  CAST(coalesce(sum(u.amount) FILTER (u.direction = 'DEBIT'), 0) AS DECIMAL(28,2)) AS debit_amount
FROM resumed r JOIN used u ON u.account_id = r.account_id
  AND u.transaction_date BETWEEN r.reactivation_date AND r.reactivation_date + 29
GROUP BY ALL
