SELECT account_id, snapshot_date, previous_snapshot_date,
  CAST(current_balance - previous_balance AS DECIMAL(28,2)) AS balance_change,
  CAST(posted AS DECIMAL(28,2)) AS posted_amount,
  CAST(current_balance - previous_balance - posted AS DECIMAL(28,2)) AS unexplained_amount
FROM (
  SELECT s.*, coalesce((
      SELECT sum(t.signed_amount)
      FROM (SELECT DISTINCT transaction_id, account_id, transaction_date, signed_amount
            FROM account_transaction WHERE upper(trim(transaction_status, ' ')) = 'POSTED') t
      WHERE t.account_id = s.account_id AND t.transaction_date > s.previous_snapshot_date
        AND t.transaction_date <= s.snapshot_date), 0) AS posted
  FROM (
    SELECT account_id, snapshot_date, current_balance,
      lag(snapshot_date) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS previous_snapshot_date,
      lag(current_balance) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS previous_balance
    FROM (SELECT * FROM account_balance_snapshot WHERE current_balance IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY account_id, snapshot_date
                                     ORDER BY created_ts DESC, balance_snapshot_id DESC) = 1)) s
  WHERE s.previous_snapshot_date IS NOT NULL)
WHERE current_balance - previous_balance <> posted
