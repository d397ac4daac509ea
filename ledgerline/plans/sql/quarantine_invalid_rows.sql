SELECT table_name, record_id, list_sort(list(DISTINCT rule)) AS failed_rules,
       bool_or(severity = 'error') AS quarantined
FROM all_rule_results GROUP BY table_name, record_id
