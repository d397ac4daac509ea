SELECT p.product_id, p.product_code, p.product_category, p.product_type,
       CAST(coalesce(a.open_account_count, 0) AS BIGINT) AS open_account_count,
       CAST(coalesce(a.deposit_balance, 0) AS DECIMAL(28,2)) AS deposit_balance,
       CAST(coalesce(l.loan_count, 0) AS BIGINT) AS loan_count,
       CAST(coalesce(l.outstanding_principal, 0) AS DECIMAL(28,2)) AS outstanding_principal,
       CAST(coalesce(l.delinquent_principal, 0) AS DECIMAL(28,2)) AS delinquent_principal,
       CAST(coalesce(t.posted_transaction_count, 0) AS BIGINT) AS posted_transaction_count,
       CAST(coalesce(t.posted_transaction_amount, 0) AS DECIMAL(28,2)) AS posted_transaction_amount
FROM (SELECT DISTINCT product_id, product_code, product_category, product_type FROM int_account
      UNION SELECT DISTINCT product_id, product_code, product_category, product_type FROM dim_loan) p
LEFT JOIN (SELECT product_id, count(*) AS open_account_count,
                  sum(coalesce(current_balance, 0)) AS deposit_balance
           FROM int_account WHERE open_account_flag GROUP BY product_id) a
       ON p.product_id = a.product_id
LEFT JOIN (SELECT product_id, count(*) AS loan_count,
                  sum(current_principal_balance) AS outstanding_principal,
                  sum(CASE WHEN delinquent_flag THEN current_principal_balance ELSE 0 END)
                      AS delinquent_principal
           FROM dim_loan GROUP BY product_id) l ON p.product_id = l.product_id
LEFT JOIN (SELECT product_id, count(*) AS posted_transaction_count,
                  sum(amount) AS posted_transaction_amount
           FROM (SELECT DISTINCT transaction_id, product_id, amount
                 FROM fct_account_transaction WHERE posted_flag)
           GROUP BY product_id) t ON p.product_id = t.product_id
