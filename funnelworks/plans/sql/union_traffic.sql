SELECT * FROM daily_web_visits UNION ALL SELECT * FROM daily_tracker_clicks
