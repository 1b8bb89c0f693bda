SELECT s.*,
       coalesce(o.source, utm_source, traffic_source) AS order_source,
       coalesce(v.source, utm_source, traffic_source) AS visit_source
FROM scan_web_sessions s
LEFT JOIN winning_rules o ON o.rule_set = 'web_order' AND o.name = s.utm_source
LEFT JOIN winning_rules v ON v.rule_set = 'web_visit' AND v.name = s.utm_source
