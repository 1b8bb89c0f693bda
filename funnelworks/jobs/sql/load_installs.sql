SELECT i.*, install_datetime::DATE AS date, coalesce(w.source, tracker_name) AS source,
       if(contains(lower(tracker_name), 'qr'), 'web QR', 'mobile') AS ad_category
FROM scan_installs i
LEFT JOIN winning_rules w ON w.rule_set = 'install' AND w.name = i.tracker_name
