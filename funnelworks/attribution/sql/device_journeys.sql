WITH first_bookings AS (
    SELECT appmetrica_device_id, min(event_datetime) AS booked_at FROM booking_events WHERE is_valid GROUP BY ALL
),
channels AS (SELECT DISTINCT source AS channel FROM source_rules WHERE rule_set = 'install')
SELECT appmetrica_device_id, list(coalesce(channel, 'other') ORDER BY number) AS path, count(*) AS touches,
       booked_at IS NOT NULL AS converted
FROM install_sequence
LEFT JOIN first_bookings USING (appmetrica_device_id)
LEFT JOIN channels ON channel = source
WHERE appmetrica_device_id IS NOT NULL AND coalesce(install_datetime <= booked_at, true)
GROUP BY appmetrica_device_id, booked_at
