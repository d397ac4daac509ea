SELECT t.table_name, c.category,
       CAST(count(r.record_id) AS BIGINT) AS violations,
       CAST(count(DISTINCT r.record_id) AS BIGINT) AS records
FROM (VALUES ('branch'), ('product'), ('bank_customer'), ('account'),
             ('customer_account_relationship'), ('account_transaction'), ('loan'),
             ('loan_payment')) t(table_name)
CROSS JOIN (VALUES ('completeness'), ('uniqueness'), ('validity'), ('consistency'),
                   ('referential_integrity'), ('timeliness')) c(category)
LEFT JOIN all_rule_results r ON r.table_name = t.table_name AND r.category = c.category
GROUP BY t.table_name, c.category
