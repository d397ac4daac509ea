SELECT transaction_month, transaction_category, transaction_channel, transaction_status,
       CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(credit_amount) AS DECIMAL(28,2)) AS credit_amount,
       CAST(sum(debit_amount) AS DECIMAL(28,2)) AS debit_amount,
       CAST(sum(signed_amount) AS DECIMAL(28,2)) AS net_amount,
       CAST(count(*) FILTER (WHERE posted_flag) AS BIGINT) AS posted_count
FROM fct_account_transaction
GROUP BY transaction_month, transaction_category, transaction_channel, transaction_status
