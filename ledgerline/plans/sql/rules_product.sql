SELECT * FROM r_product
