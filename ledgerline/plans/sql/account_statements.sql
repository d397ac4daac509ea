SELECT * FROM (
  WITH posted AS (
    SELECT DISTINCT transaction_id, account_id, transaction_date, signed_amount
    FROM account_transaction WHERE upper(trim(transaction_status, ' ')) = 'POSTED'),
  dated AS (
    SELECT a.account_id, a.current_balance, t.signed_amount,
      CASE WHEN NOT regexp_full_match(coalesce(trim(a.statement_cycle, ' '), ''), '0[1-9]|1[0-9]|2[0-8]')
           THEN last_day(t.transaction_date)
           ELSE (SELECT min(d)::DATE FROM generate_series(t.transaction_date, t.transaction_date + INTERVAL 31 DAY, INTERVAL 1 DAY) AS g(d)
                 WHERE strftime(d, '%d') = trim(a.statement_cycle, ' ')) END AS period_end
    FROM posted t JOIN account a USING (account_id)),
  periods AS (
    SELECT account_id, period_end, any_value(current_balance) AS balance, sum(signed_amount) AS net,
      coalesce(sum(signed_amount) FILTER (signed_amount > 0), 0) AS credit_amount,
      coalesce(-sum(signed_amount) FILTER (signed_amount < 0), 0) AS debit_amount,
      count(*) AS transaction_count
    FROM dated GROUP BY ALL),
  closed AS (
    SELECT *, balance - (SELECT coalesce(sum(l.net), 0) FROM periods l
                         WHERE l.account_id = p.account_id AND l.period_end > p.period_end) AS closing_balance
    FROM periods p)
  SELECT account_id, period_end, closing_balance - credit_amount + debit_amount AS opening_balance,
    credit_amount, debit_amount, closing_balance, transaction_count
  FROM closed)
