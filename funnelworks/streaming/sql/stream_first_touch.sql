SELECT f.* EXCLUDE (date), count(*) AS install_rows
FROM first_touch_installs f
JOIN scan_installs i ON i.appmetrica_device_id = f.appmetrica_device_id
GROUP BY ALL
