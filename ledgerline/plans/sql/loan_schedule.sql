SELECT l.loan_id, CAST(k.instalment_number AS INTEGER) AS instalment_number,
       CAST(l.origination_date + CAST(round_even(k.instalment_number * 30.4375, 0) AS INTEGER) AS DATE)
           AS due_date,
       p.monthly_payment AS scheduled_amount
FROM loan l
JOIN (SELECT loan_id,
             CASE WHEN term_months > 0 AND original_principal IS NOT NULL AND interest_rate IS NOT NULL THEN
                 CAST(round(CASE WHEN interest_rate > 0 THEN
                     CAST(original_principal AS DOUBLE) * (interest_rate / 12.0)
                     * pow(1 + interest_rate / 12.0, term_months)
                     / (pow(1 + interest_rate / 12.0, term_months) - 1)
                     ELSE CAST(original_principal AS DOUBLE) / term_months END, 2) AS DECIMAL(18,2))
             END AS monthly_payment
      FROM loan) p ON l.loan_id = p.loan_id,
     LATERAL (SELECT unnest(range(1, least(l.term_months,
                  greatest(1, 12 * (2026 - year(l.origination_date)) + 7 - month(l.origination_date))) + 1))
              AS instalment_number) k
WHERE l.term_months > 0
