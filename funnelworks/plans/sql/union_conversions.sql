SELECT id, sphere, event_name, event_datetime, device_category, source, ad_category, traffic_source,
       first_t, date, bookings
FROM (
    SELECT *, 'mobile' AS device_category, event_datetime::DATE AS date
    FROM attribution_status
    WHERE event_name IN $booking_event AND length(id) > 10 AND first_t <> 'none'
    UNION ALL BY NAME
    SELECT *, 'first_metrika' AS first_t FROM count_web_bookings
)
