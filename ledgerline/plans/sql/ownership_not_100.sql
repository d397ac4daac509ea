SELECT * FROM r_ownership
