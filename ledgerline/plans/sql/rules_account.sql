SELECT * FROM r_account
