SELECT DISTINCT * EXCLUDE (event_receive_datetime)
FROM app_events
WHERE event_receive_datetime BETWEEN event_datetime AND event_datetime + INTERVAL 168 HOUR
