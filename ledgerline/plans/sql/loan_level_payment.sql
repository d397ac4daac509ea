SELECT loan_id,
       CASE WHEN term_months > 0 AND original_principal IS NOT NULL AND interest_rate IS NOT NULL THEN
           CAST(round(CASE WHEN interest_rate > 0 THEN
               CAST(original_principal AS DOUBLE) * (interest_rate / 12.0)
               * pow(1 + interest_rate / 12.0, term_months)
               / (pow(1 + interest_rate / 12.0, term_months) - 1)
               ELSE CAST(original_principal AS DOUBLE) / term_months END, 2) AS DECIMAL(18,2))
       END AS monthly_payment
FROM loan
