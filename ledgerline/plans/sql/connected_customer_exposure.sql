SELECT * FROM (
  WITH RECURSIVE owners AS (
    SELECT DISTINCT customer_id, account_id
    FROM customer_account_relationship SEMI JOIN bank_customer USING (customer_id) SEMI JOIN account USING (account_id)
    WHERE relationship_type IN ('PRIMARY_OWNER', 'JOINT_OWNER', 'TRUSTEE') AND active_flag
      AND coalesce(relationship_end_date, DATE '2026-07-18') >= DATE '2026-07-18'),
  shared AS (SELECT DISTINCT l.customer_id AS one, r.customer_id AS other FROM owners l JOIN owners r USING (account_id)),
  reached AS (
    SELECT customer_id, customer_id AS other FROM bank_customer
    UNION SELECT r.customer_id, s.other FROM reached r JOIN shared s ON s.one = r.other),
  members AS (SELECT customer_id, min(other) AS group_id FROM reached GROUP BY 1),
  deposits AS (
    SELECT group_id, count(*) AS account_count, coalesce(sum(current_balance), 0) AS deposit_balance
    FROM (SELECT DISTINCT group_id, account_id FROM members JOIN owners USING (customer_id)) JOIN account USING (account_id)
    GROUP BY 1),
  borrowed AS (
    SELECT group_id, count(*) AS loan_count, sum(current_principal_balance) AS outstanding_principal
    FROM members JOIN loan USING (customer_id) GROUP BY 1)
  SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS customer_count,
    coalesce(account_count, 0) AS account_count, coalesce(deposit_balance, 0) AS deposit_balance,
    coalesce(loan_count, 0) AS loan_count, coalesce(outstanding_principal, 0) AS outstanding_principal
  FROM members LEFT JOIN deposits USING (group_id) LEFT JOIN borrowed USING (group_id))
