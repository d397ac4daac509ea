SELECT d.loan_id, CAST(coalesce(f.payment_rows, 0) AS BIGINT) AS payment_rows,
       d.scheduled_payment_count AS dim_scheduled_count,
       CAST(coalesce(f.fact_total_paid, 0) AS DECIMAL(28,2)) AS fact_total_paid,
       d.total_payment_amount AS dim_total_paid,
       coalesce(f.payment_rows, 0) = d.scheduled_payment_count
           AND coalesce(f.fact_total_paid, 0) = d.total_payment_amount AS matches
FROM dim_loan d LEFT JOIN (
    SELECT loan_id, count(*) AS payment_rows, sum(coalesce(total_payment_amount, 0)) AS fact_total_paid
    FROM fct_loan_payment GROUP BY loan_id) f ON d.loan_id = f.loan_id
