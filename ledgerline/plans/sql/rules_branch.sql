SELECT * FROM r_branch
