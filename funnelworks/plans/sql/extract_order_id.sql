SELECT appmetrica_device_id, event_datetime, event_json, id FROM load_app_events
