SELECT loan_id, expected_maturity_date, elapsed_share,
       CAST(round(CAST(original_principal AS DOUBLE) * (1 - elapsed_share), 2) AS DECIMAL(18,2))
           AS straight_line_balance
FROM (
    SELECT loan_id, original_principal,
           CAST(origination_date + CAST(round_even(term_months * 30.4375, 0) AS INTEGER) AS DATE)
               AS expected_maturity_date,
           least(greatest(date_diff('day', origination_date, DATE '2026-07-18')
                          / greatest(CAST(round_even(term_months * 30.4375, 0) AS INTEGER), 1), 0.0),
                 0.95) AS elapsed_share
    FROM loan WHERE term_months > 0)
