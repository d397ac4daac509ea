SELECT account_id, account_number, branch_name, account_status, current_balance, overdraft_limit,
       CAST(-(current_balance + overdraft_limit) AS DECIMAL(18,2)) AS excess_amount
FROM int_account WHERE overdraft_limit_exceeded_flag
