SELECT id, sphere, appmetrica_device_id, event_datetime, source, ad_category, first_t
FROM attribution_status
WHERE event_name IN $booking_event AND length(id) > 10
