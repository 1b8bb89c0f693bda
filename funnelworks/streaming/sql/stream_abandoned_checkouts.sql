SELECT appmetrica_device_id, event_datetime AS checkout_at, count(*) AS checkout_rows
FROM scan_app_events c
WHERE event_name = 'checkout_start' AND appmetrica_device_id IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM filter_booking_events b
    WHERE b.appmetrica_device_id = c.appmetrica_device_id
      AND b.event_datetime BETWEEN c.event_datetime AND c.event_datetime + INTERVAL 30 MINUTE
)
GROUP BY ALL
