SELECT scheduled_payment_month, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(sum(coalesce(scheduled_amount, 0)) AS DECIMAL(28,2)) AS scheduled_amount,
       CAST(sum(coalesce(total_payment_amount, 0)) AS DECIMAL(28,2)) AS collected_amount,
       CAST(count(*) FILTER (WHERE paid_flag) AS BIGINT) AS paid_count,
       CAST(count(*) FILTER (WHERE late_payment_flag) AS BIGINT) AS late_count,
       CAST(count(*) FILTER (WHERE payment_failure_flag) AS BIGINT) AS failure_count,
       CAST(count(*) FILTER (WHERE overdue_payment_flag) AS BIGINT) AS overdue_count
FROM fct_loan_payment GROUP BY scheduled_payment_month
