SELECT id, date, device_category, utm_source, traffic_source, order_source AS source, 'web' AS ad_category,
       count(*) AS bookings
FROM load_web_sessions
WHERE id IS NOT NULL
GROUP BY ALL
