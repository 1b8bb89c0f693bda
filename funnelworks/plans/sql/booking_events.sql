SELECT appmetrica_device_id, event_timestamp, event_datetime, date, id, sphere,
       coalesce(length(id) > 10, false) AS is_valid
FROM load_app_events
WHERE event_name IN $booking_event
