SELECT b.date, source, ad_category, sphere, count(*) FILTER (is_valid) AS bookings
FROM booking_events b
LEFT JOIN first_touch_installs USING (appmetrica_device_id)
GROUP BY ALL
