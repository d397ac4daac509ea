SELECT * FROM r_payment
