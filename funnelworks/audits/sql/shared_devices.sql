WITH customers AS (
    SELECT appmetrica_device_id, source, ad_category, count(*) AS orders,
           count(*) / sum(count(*)) OVER (PARTITION BY source, ad_category) AS share
    FROM app_orders
    LEFT JOIN first_touch_installs USING (appmetrica_device_id)
    WHERE appmetrica_device_id IS NOT NULL
    GROUP BY appmetrica_device_id, source, ad_category
),
activity AS (
    SELECT appmetrica_device_id, count(DISTINCT date_trunc('hour', event_datetime)) AS active_hours
    FROM scan_app_events
    WHERE event_datetime < DATE '$run_day'
    GROUP BY appmetrica_device_id
)
SELECT appmetrica_device_id, source, ad_category, active_hours, orders, share
FROM customers
JOIN activity USING (appmetrica_device_id)
WHERE active_hours > 2 * (DATE '$run_day' - DATE '$report_start')
