SELECT DISTINCT loan_payment_id, loan_id, payment_status, total_payment_amount,
       calculated_payment_amount, payment_allocation_variance, payment_variance_amount,
       payment_allocation_variance <> 0 AS allocation_break
FROM fct_loan_payment WHERE payment_allocation_variance <> 0 OR payment_variance_amount <> 0
