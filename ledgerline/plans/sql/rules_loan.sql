SELECT * FROM r_loan
