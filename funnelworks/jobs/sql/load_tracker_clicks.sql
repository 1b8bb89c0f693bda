SELECT c.*, click_datetime::DATE AS date, coalesce(w.source, tracker_name) AS source,
       if(contains(lower(tracker_name), 'qr'), 'web QR', 'mobile') AS ad_category
FROM scan_tracker_clicks c
LEFT JOIN winning_rules w ON w.rule_set = 'click' AND w.name = c.tracker_name
