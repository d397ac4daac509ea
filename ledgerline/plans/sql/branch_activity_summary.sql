SELECT transaction_branch_id, transaction_year, max(transaction_branch_name) AS transaction_branch_name,
       CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(count(*) FILTER (WHERE transaction_branch_id IS DISTINCT FROM account_branch_id) AS BIGINT)
           AS away_count
FROM int_account_transaction WHERE transaction_branch_id IS NOT NULL
GROUP BY transaction_branch_id, transaction_year
