SELECT * FROM (
  WITH counted AS (
    SELECT s.account_id, s.snapshot_date, s.current_balance FROM account_balance_snapshot s
    WHERE s.current_balance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, snapshot_date ORDER BY created_ts DESC, balance_snapshot_id DESC) = 1),
  days AS (
    SELECT a.account_id, a.product_id, a.branch_id, g.d::DATE AS day
    FROM account a SEMI JOIN product USING (product_id) SEMI JOIN branch USING (branch_id)
      JOIN (SELECT account_id, min(snapshot_date) AS first FROM counted GROUP BY 1) USING (account_id),
      generate_series(first, least(coalesce(a.close_date, DATE '2026-07-18'), DATE '2026-07-18'), INTERVAL 1 DAY) AS g(d)),
  daily AS (
    SELECT d.*, date_trunc('month', day)::DATE AS balance_month, c.current_balance AS balance
    FROM days d ASOF JOIN counted c ON d.account_id = c.account_id AND d.day >= c.snapshot_date),
  monthly AS (
    SELECT balance_month, product_id, branch_id, count(DISTINCT account_id) AS account_count,
      (sum(balance) * 100)::HUGEINT AS cents,
      date_part('day', least(last_day(balance_month), DATE '2026-07-18')) AS month_days,
      coalesce(sum(balance) FILTER (day = least(last_day(balance_month), DATE '2026-07-18')), 0) AS closing_balance
    FROM daily GROUP BY ALL)
  SELECT balance_month, product_id, branch_id, account_count,
    (sign(cents) * ((2 * abs(cents) + month_days) // (2 * month_days)))::DECIMAL(28, 0) * 0.01 AS average_balance,
    closing_balance
  FROM monthly)
