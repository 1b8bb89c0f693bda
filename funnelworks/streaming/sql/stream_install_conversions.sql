SELECT DISTINCT appmetrica_device_id, install_datetime, tracker_name, id, event_datetime, source,
       (epoch_us(event_datetime) - epoch_us(install_datetime)) // 1000000 AS lag_seconds
FROM load_installs
JOIN booking_events USING (appmetrica_device_id)
WHERE is_valid AND event_datetime BETWEEN install_datetime AND install_datetime + INTERVAL 1 HOUR
