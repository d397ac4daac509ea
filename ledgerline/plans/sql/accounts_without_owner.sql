SELECT * FROM r_no_owner
