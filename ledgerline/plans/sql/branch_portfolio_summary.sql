SELECT b.branch_id, b.branch_name, b.branch_status,
       CAST(coalesce(a.open_account_count, 0) AS BIGINT) AS open_account_count,
       CAST(coalesce(a.deposit_balance, 0) AS DECIMAL(28,2)) AS deposit_balance,
       CAST(coalesce(l.loan_count, 0) AS BIGINT) AS loan_count,
       CAST(coalesce(l.outstanding_principal, 0) AS DECIMAL(28,2)) AS outstanding_principal,
       CAST(coalesce(l.delinquent_principal, 0) AS DECIMAL(28,2)) AS delinquent_principal
FROM stg_branch b
LEFT JOIN (SELECT branch_id, count(*) AS open_account_count,
                  sum(coalesce(current_balance, 0)) AS deposit_balance
           FROM int_account WHERE open_account_flag GROUP BY branch_id) a ON b.branch_id = a.branch_id
LEFT JOIN (SELECT branch_id, count(*) AS loan_count,
                  sum(current_principal_balance) AS outstanding_principal,
                  sum(CASE WHEN delinquent_flag THEN current_principal_balance ELSE 0 END)
                      AS delinquent_principal
           FROM dim_loan GROUP BY branch_id) l ON b.branch_id = l.branch_id
