SELECT 'install' AS rule_set, tracker_name AS name FROM scan_installs
UNION ALL SELECT 'click', tracker_name FROM scan_tracker_clicks
UNION ALL SELECT 'web_order', utm_source FROM scan_web_sessions WHERE id IS NOT NULL
UNION ALL SELECT 'web_visit', utm_source FROM scan_web_sessions
