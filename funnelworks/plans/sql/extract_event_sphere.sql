SELECT appmetrica_device_id, event_datetime, event_json, sphere FROM load_app_events
