SELECT * FROM r_transaction
