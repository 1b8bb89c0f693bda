SELECT id, booked_at, i.install_datetime AS touch_datetime, i.source AS last_source,
       i.ad_category AS last_ad_category, f.source AS first_source,
       i.install_datetime IS NOT NULL AND i.source IS DISTINCT FROM f.source AS is_changed
FROM app_orders o
LEFT JOIN first_touch_installs f ON f.appmetrica_device_id = o.appmetrica_device_id
LEFT JOIN load_installs i
    ON i.appmetrica_device_id = o.appmetrica_device_id
    AND i.install_datetime BETWEEN booked_at - INTERVAL 720 HOUR AND booked_at
QUALIFY row_number() OVER (PARTITION BY id ORDER BY i.install_datetime DESC, i.tracker_name) = 1
