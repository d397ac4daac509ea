SELECT * FROM r_customer
