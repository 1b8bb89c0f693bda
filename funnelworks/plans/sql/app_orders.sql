SELECT id, event_datetime AS booked_at, date, appmetrica_device_id, sphere,
       count(*) OVER (PARTITION BY id) AS reports,
       count(DISTINCT appmetrica_device_id) OVER (PARTITION BY id) AS devices
FROM booking_events
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_datetime, appmetrica_device_id, sphere) = 1
