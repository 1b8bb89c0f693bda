WITH dated AS (
    SELECT appmetrica_device_id, date AS order_day, min(date) OVER (PARTITION BY appmetrica_device_id) AS first_day
    FROM app_orders
    WHERE appmetrica_device_id IS NOT NULL AND date < DATE '$run_day'
)
SELECT date_trunc('month', first_day)::DATE AS month, source,
       count(DISTINCT appmetrica_device_id) AS customers,
       count(DISTINCT appmetrica_device_id) FILTER (order_day - first_day BETWEEN 1 AND 30) AS repeaters,
       count(*) FILTER (order_day - first_day <= 30) AS orders_30d,
       repeaters / customers AS repeat_rate
FROM dated
LEFT JOIN first_touch_installs USING (appmetrica_device_id)
WHERE first_day + 30 < DATE '$run_day'
GROUP BY month, source
