-- Every pair of a raw name and a rule that matches it.
SELECT r.rule_id, r.rule_set, r.source, n.name
FROM (
    SELECT tracker_name AS name FROM installs
    UNION SELECT tracker_name FROM tracker_clicks
    UNION SELECT utm_source FROM web_sessions
) n
JOIN source_rules r ON CASE WHEN r.match_case
    THEN n.name LIKE r.pattern
         AND coalesce(n.name LIKE r.also_pattern, true)
         AND coalesce(n.name NOT LIKE r.unless_pattern, true)
    ELSE lower(n.name) LIKE lower(r.pattern)
         AND coalesce(lower(n.name) LIKE lower(r.also_pattern), true)
         AND coalesce(lower(n.name) NOT LIKE lower(r.unless_pattern), true)
    END
