SELECT appmetrica_device_id, event_datetime, event_name, id, coalesce(length(id) > 10, false) AS is_valid
FROM load_app_events
