SELECT product_type, delinquency_bucket, CAST(count(*) AS BIGINT) AS loan_count,
       CAST(sum(current_principal_balance) AS DECIMAL(28,2)) AS outstanding_principal,
       CAST(sum(late_payment_count) AS BIGINT) AS late_payment_count,
       CAST(count(*) FILTER (WHERE delinquent_flag) AS BIGINT) AS delinquent_loan_count
FROM dim_loan GROUP BY product_type, delinquency_bucket
