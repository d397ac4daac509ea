SELECT c.customer_id, c.customer_name, c.active_account_count, c.active_customer_flag,
       CAST(coalesce(l.loan_count, 0) AS BIGINT) AS loan_count,
       CAST(coalesce(l.outstanding_principal, 0) AS DECIMAL(28,2)) AS outstanding_principal,
       CAST(coalesce(l.delinquent_loan_count, 0) AS BIGINT) AS delinquent_loan_count
FROM dim_customer c LEFT JOIN (
    SELECT customer_id, count(*) AS loan_count, sum(current_principal_balance) AS outstanding_principal,
           count(*) FILTER (WHERE delinquent_flag) AS delinquent_loan_count
    FROM dim_loan GROUP BY customer_id) l ON c.customer_id = l.customer_id
