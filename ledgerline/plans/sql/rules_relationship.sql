SELECT * FROM r_relationship
