SELECT account_id, transaction_month,
       CAST(sum(credit_amount) AS DECIMAL(28,2)) AS credit_amount,
       CAST(sum(debit_amount) AS DECIMAL(28,2)) AS debit_amount,
       CAST(sum(signed_amount) AS DECIMAL(28,2)) AS net_amount,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS transaction_count
FROM (SELECT DISTINCT * FROM fct_account_transaction WHERE posted_flag)
GROUP BY account_id, transaction_month
