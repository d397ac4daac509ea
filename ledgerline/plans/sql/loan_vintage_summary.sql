SELECT CAST(year(origination_date) AS INTEGER) AS origination_year, product_type,
       CAST(count(*) AS BIGINT) AS loan_count,
       CAST(sum(original_principal) AS DECIMAL(28,2)) AS original_principal,
       CAST(sum(current_principal_balance) AS DECIMAL(28,2)) AS outstanding_principal,
       CAST(count(*) FILTER (WHERE charged_off_flag) AS BIGINT) AS charged_off_count,
       CAST(count(*) FILTER (WHERE paid_off_flag) AS BIGINT) AS paid_off_count
FROM dim_loan GROUP BY 1, 2
