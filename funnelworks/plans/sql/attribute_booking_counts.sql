SELECT event_date, sphere, source, ad_category, bookings
FROM count_app_bookings
LEFT JOIN first_touch_installs USING (appmetrica_device_id)
