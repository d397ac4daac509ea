SELECT branch_id, age_group, max(branch_name) AS branch_name, CAST(count(*) AS BIGINT) AS customer_count,
       CAST(count(*) FILTER (WHERE active_customer_flag) AS BIGINT) AS active_customer_count,
       CAST(count(*) FILTER (WHERE multi_account_customer_flag) AS BIGINT)
           AS multi_account_customer_count,
       CAST(avg(customer_tenure_days) AS DOUBLE) AS avg_tenure_days
FROM dim_customer GROUP BY branch_id, age_group
