SELECT rule_set, name, min(rule_id) AS rule_id, arg_min(source, rule_id) AS source
FROM rule_matches
GROUP BY rule_set, name
