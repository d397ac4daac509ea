SELECT h.customer_id, f.transaction_month, CAST(count(*) AS BIGINT) AS account_count,
       CAST(sum(f.credit_amount) AS DECIMAL(28,2)) AS credit_amount,
       CAST(sum(f.debit_amount) AS DECIMAL(28,2)) AS debit_amount,
       CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS net_amount,
       CAST(sum(f.transaction_count) AS BIGINT) AS transaction_count
FROM (SELECT account_id, transaction_month, sum(credit_amount) AS credit_amount,
             sum(debit_amount) AS debit_amount, sum(signed_amount) AS net_amount,
             count(*) AS transaction_count
      FROM (SELECT DISTINCT * FROM fct_account_transaction WHERE posted_flag)
      GROUP BY account_id, transaction_month) f
JOIN (SELECT DISTINCT customer_id, account_id FROM customer_account_relationship
      WHERE active_flag) h ON f.account_id = h.account_id
GROUP BY h.customer_id, f.transaction_month
