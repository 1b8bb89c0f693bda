WITH proposed AS (
    SELECT rule_set, name, first(source ORDER BY source NOT IN ('vk_posev', 'tg_posev'), rule_id) AS source
    FROM rule_matches
    GROUP BY rule_set, name
)
SELECT rule_set, name, w.source AS old_source, p.source AS new_source, count(*) AS row_count
FROM names_by_rule_set
LEFT JOIN winning_rules w USING (rule_set, name)
LEFT JOIN proposed p USING (rule_set, name)
WHERE w.source IS DISTINCT FROM p.source
GROUP BY rule_set, name, w.source, p.source
