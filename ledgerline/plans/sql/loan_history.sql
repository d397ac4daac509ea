SELECT * FROM (
  WITH counted AS (
    SELECT loan_id, snapshot_date, upper(trim(loan_status, ' ')) AS loan_status,
      CASE WHEN coalesce(days_past_due, 0) = 0 THEN 'CURRENT' WHEN days_past_due < 0 THEN 'UNKNOWN'
      WHEN days_past_due < 30 THEN '1_29_DAYS' WHEN days_past_due < 60 THEN '30_59_DAYS'
      WHEN days_past_due < 90 THEN '60_89_DAYS' ELSE '90_PLUS_DAYS' END AS bucket
    FROM loan_snapshot
    QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY created_ts DESC, loan_snapshot_id DESC) = 1),
  numbered AS (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date)
      - row_number() OVER (PARTITION BY loan_id, loan_status, bucket ORDER BY snapshot_date) AS run
    FROM counted),
  runs AS (
    SELECT loan_id, loan_status, bucket, min(snapshot_date) AS valid_from FROM numbered
    GROUP BY loan_id, loan_status, bucket, run),
  dated AS (SELECT *, lead(valid_from) OVER (PARTITION BY loan_id ORDER BY valid_from) AS valid_to FROM runs)
  SELECT loan_id, valid_from, valid_to, loan_status, bucket AS delinquency_bucket, valid_to IS NULL AS current_flag
  FROM dated)
