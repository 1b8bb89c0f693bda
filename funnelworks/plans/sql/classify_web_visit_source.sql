SELECT utm_source, traffic_source, visit_source, count(*) AS row_count FROM load_web_sessions GROUP BY ALL
