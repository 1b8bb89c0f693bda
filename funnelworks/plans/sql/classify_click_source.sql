SELECT tracker_name, source, count(*) AS row_count FROM load_tracker_clicks GROUP BY ALL
