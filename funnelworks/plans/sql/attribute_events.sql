SELECT e.appmetrica_device_id, event_timestamp, event_datetime, event_name, id, sphere,
       number, install_timestamp, install_datetime, source, ad_category
FROM load_app_events e
LEFT JOIN install_sequence i ON i.appmetrica_device_id = e.appmetrica_device_id AND i.number = 1
