SELECT transaction_year, merchant, spend_rank, total_spend, transaction_count, account_count
FROM (
    SELECT transaction_year, merchant, total_spend, transaction_count, account_count,
           CAST(row_number() OVER (PARTITION BY transaction_year
                                   ORDER BY total_spend DESC, merchant ASC) AS INTEGER) AS spend_rank
    FROM (
        SELECT transaction_year, upper(trim(merchant_name, ' ')) AS merchant,
               CAST(sum(debit_amount) AS DECIMAL(28,2)) AS total_spend,
               CAST(count(DISTINCT transaction_id) AS BIGINT) AS transaction_count,
               CAST(count(DISTINCT account_id) AS BIGINT) AS account_count
        FROM (SELECT DISTINCT * FROM fct_account_transaction
              WHERE posted_flag AND merchant_name IS NOT NULL AND debit_credit_indicator = 'DEBIT')
        GROUP BY 1, 2))
WHERE spend_rank <= 10
