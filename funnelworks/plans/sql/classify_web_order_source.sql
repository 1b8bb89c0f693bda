SELECT utm_source, traffic_source, order_source, count(*) AS row_count FROM load_web_sessions GROUP BY ALL
