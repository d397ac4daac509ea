SELECT DISTINCT * FROM loan_payment
