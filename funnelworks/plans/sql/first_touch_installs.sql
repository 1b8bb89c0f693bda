SELECT appmetrica_device_id, install_timestamp, install_datetime, install_datetime::DATE AS date,
       tracker_name, source, ad_category
FROM install_sequence
WHERE number = 1 AND appmetrica_device_id IS NOT NULL
