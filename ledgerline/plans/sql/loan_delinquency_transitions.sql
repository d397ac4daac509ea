SELECT * FROM (
  WITH monthly AS (
    SELECT loan_id, date_trunc('month', snapshot_date)::DATE AS snapshot_month, current_principal_balance,
      CASE WHEN coalesce(days_past_due, 0) = 0 THEN 'CURRENT' WHEN days_past_due < 0 THEN 'UNKNOWN'
      WHEN days_past_due < 30 THEN '1_29_DAYS' WHEN days_past_due < 60 THEN '30_59_DAYS'
      WHEN days_past_due < 90 THEN '60_89_DAYS' ELSE '90_PLUS_DAYS' END AS bucket
    FROM loan_snapshot
    QUALIFY row_number() OVER (PARTITION BY loan_id, date_trunc('month', snapshot_date)
                               ORDER BY snapshot_date DESC, created_ts DESC, loan_snapshot_id DESC) = 1),
  moves AS (
    SELECT n.snapshot_month, b.bucket AS from_bucket, n.bucket AS to_bucket, count(*) AS loan_count,
      sum(b.current_principal_balance) AS opening_principal
    FROM monthly n JOIN monthly b ON b.loan_id = n.loan_id AND b.snapshot_month = n.snapshot_month - INTERVAL 1 MONTH
    GROUP BY 1, 2, 3)
  SELECT *, loan_count / sum(loan_count) OVER (PARTITION BY snapshot_month, from_bucket) AS roll_rate FROM moves)
