, days AS (
  SELECT customer_id, transaction_date, sum(amount) AS cash, count(*) AS transactions
  FROM (
    SELECT DISTINCT x.transaction_id, r.customer_id, x.transaction_date, x.amount
    FROM account_transaction x JOIN customer_account_relationship r
      ON r.account_id = x.account_id AND r.relationship_start_date <= x.transaction_date
        AND coalesce(r.relationship_end_date, x.transaction_date) >= x.transaction_date
    WHERE r.relationship_type IN ('PRIMARY_OWNER', 'JOINT_OWNER', 'TRUSTEE')
      AND upper(trim(x.transaction_status, ' ')) = 'POSTED'
      AND upper(trim(x.transaction_type, ' ')) IN ('DEPOSIT', 'WITHDRAWAL', 'ATM')
      AND upper(trim(x.transaction_channel, ' ')) IN ('BRANCH', 'ATM')
      AND upper(trim(x.debit_credit_indicator, ' ')) = 'CREDIT')
  GROUP BY ALL HAVING sum(amount) <= 10000)
SELECT a.customer_id, a.transaction_date AS window_end,
  CAST(sum(b.cash) AS DECIMAL(28,2)) AS cash_amount, count(*) AS day_count,
  CAST(sum(b.transactions) AS BIGINT) AS transaction_count
FROM days a JOIN days b ON b.customer_id = a.customer_id
  AND b.transaction_date BETWEEN a.transaction_date - 6 AND a.transaction_date
GROUP BY ALL HAVING sum(b.cash) > 10000
