WITH hits AS (
    SELECT m.rule_id, m.rule_id = w.rule_id AS won
    FROM names_by_rule_set
    JOIN rule_matches m USING (rule_set, name)
    JOIN winning_rules w USING (rule_set, name)
)
SELECT rule_id, rule_set, source, count(won) AS matched_rows, count(*) FILTER (won) AS won_rows,
       matched_rows > 0 AND won_rows = 0 AS is_hidden
FROM source_rules
LEFT JOIN hits USING (rule_id)
GROUP BY rule_id, rule_set, source
