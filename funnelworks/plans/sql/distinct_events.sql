SELECT * EXCLUDE (event_receive_datetime), count(*) AS copies, min(event_receive_datetime) AS first_received
FROM scan_app_events
GROUP BY ALL
