SELECT product_code, account_status, product_category, product_type,
       CAST(count(*) AS BIGINT) AS account_count,
       CAST(sum(coalesce(current_balance, 0)) AS DECIMAL(28,2)) AS current_balance,
       CAST(sum(coalesce(available_balance, 0)) AS DECIMAL(28,2)) AS available_balance,
       CAST(count(*) FILTER (WHERE negative_balance_flag) AS BIGINT) AS negative_balance_count,
       CAST(count(*) FILTER (WHERE joint_account_flag) AS BIGINT) AS joint_account_count
FROM int_account GROUP BY product_code, account_status, product_category, product_type
