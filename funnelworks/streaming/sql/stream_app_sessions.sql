SELECT appmetrica_device_id, session_start, session_end, count(*) AS event_rows
FROM app_sessions
JOIN scan_app_events USING (appmetrica_device_id)
WHERE event_datetime BETWEEN session_start AND session_end
GROUP BY ALL
