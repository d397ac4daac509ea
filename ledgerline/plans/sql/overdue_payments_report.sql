SELECT DISTINCT loan_payment_id, loan_id, loan_number, customer_id, customer_name,
       scheduled_payment_date,
       CAST(date_diff('day', scheduled_payment_date, DATE '2026-07-18') AS INTEGER) AS days_overdue,
       scheduled_amount, payment_status
FROM int_loan_payment WHERE overdue_payment_flag
