WITH seen(kind, name) AS (
    SELECT 'tracker', tracker_name FROM scan_installs
    UNION ALL SELECT 'tracker', tracker_name FROM scan_tracker_clicks
    UNION ALL SELECT 'utm', utm_source FROM scan_web_sessions
),
judged AS (
    SELECT kind, n.name, coalesce(o.source, n.name) AS conversion_source, coalesce(c.source, n.name) AS click_source,
           CASE WHEN o.source IS NULL AND c.source IS NULL THEN 'unmapped'
                WHEN conversion_source <> click_source THEN 'split' END AS finding
    FROM seen n
    LEFT JOIN winning_rules o ON o.name = n.name AND o.rule_set = if(kind = 'utm', 'web_order', 'install')
    LEFT JOIN winning_rules c ON c.name = n.name AND c.rule_set = if(kind = 'utm', 'web_visit', 'click')
)
SELECT *, count(*) AS row_count FROM judged WHERE name IS NOT NULL AND finding IS NOT NULL GROUP BY ALL
