SELECT event_datetime, date AS event_date, sphere, appmetrica_device_id, 'mobile' AS device_category,
       count(*) FILTER (is_valid) AS bookings
FROM booking_events
GROUP BY ALL
