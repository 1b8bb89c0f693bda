WITH devices AS (
    SELECT * FROM first_touch_installs WHERE date >= DATE '$report_start' AND date < DATE '$run_day'
),
steps AS (
    SELECT date, tracker_name, 'click' AS step FROM load_tracker_clicks
    UNION ALL BY NAME SELECT date, tracker_name, 'install' AS step, install_timestamp FROM load_installs
    UNION ALL BY NAME SELECT date, tracker_name, 'device' AS step FROM devices
    UNION ALL BY NAME
    SELECT o.date, tracker_name, 'order' AS step, comission AS earned
    FROM app_orders o
    JOIN devices USING (appmetrica_device_id)
    LEFT JOIN crm_current_state USING (id)
)
SELECT tracker_name, coalesce(any_value(w.source), tracker_name) AS source,
       if(contains(lower(tracker_name), 'qr'), 'web QR', 'mobile') AS ad_category,
       count(*) FILTER (step = 'click') AS clicks,
       count(install_timestamp) AS installs,
       count(*) FILTER (step = 'device') AS new_devices,
       count(*) FILTER (step = 'order') AS orders,
       coalesce(sum(earned), 0)::DECIMAL(28, 8) AS comission,
       installs / nullif(clicks, 0) AS install_rate,
       comission / nullif(new_devices, 0) AS comission_per_device
FROM steps
LEFT JOIN winning_rules w ON w.rule_set = 'install' AND w.name = tracker_name
WHERE date >= DATE '$report_start' AND date < DATE '$run_day'
GROUP BY tracker_name
