WITH RECURSIVE reports AS (
    SELECT DISTINCT id, appmetrica_device_id AS device FROM booking_events WHERE is_valid AND device IS NOT NULL
),
reach(device, other) AS (
    SELECT device, device FROM reports
    UNION
    SELECT reach.device, b.device
    FROM reach
    JOIN reports a ON a.device = reach.other
    JOIN reports b ON b.id = a.id AND trim(a.id, '0') <> ''
)
SELECT device AS appmetrica_device_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size,
       first(source ORDER BY install_datetime, other) AS cluster_source
FROM reach
LEFT JOIN first_touch_installs i ON i.appmetrica_device_id = other
GROUP BY device
