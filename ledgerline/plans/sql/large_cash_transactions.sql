SELECT t.customer_id, t.transaction_date, t.direction, sum(t.amount) AS cash_amount,
  count(*) AS transaction_count, count(DISTINCT t.account_id) AS account_count
FROM (
  SELECT DISTINCT x.transaction_id, r.customer_id, x.account_id, x.transaction_date, x.amount,
    upper(trim(x.debit_credit_indicator, ' ')) AS direction
  FROM account_transaction x JOIN customer_account_relationship r
    ON r.account_id = x.account_id AND r.relationship_start_date <= x.transaction_date
      AND coalesce(r.relationship_end_date, x.transaction_date) >= x.transaction_date
  WHERE r.relationship_type IN ('PRIMARY_OWNER', 'JOINT_OWNER', 'TRUSTEE')
    AND upper(trim(x.transaction_status, ' ')) = 'POSTED'
    AND upper(trim(x.transaction_type, ' ')) IN ('DEPOSIT', 'WITHDRAWAL', 'ATM')
    AND upper(trim(x.transaction_channel, ' ')) IN ('BRANCH', 'ATM')) t
WHERE t.direction IN ('CREDIT', 'DEBIT')
GROUP BY ALL HAVING sum(t.amount) > 10000
