SELECT source, ad_category, count(*) AS orders,
       count(*) FILTER (booked_at < install_datetime) AS before_install,
       count(*) FILTER (booked_at BETWEEN install_datetime AND install_datetime + INTERVAL 1 DAY) AS within_1d,
       count(*) FILTER (booked_at BETWEEN install_datetime AND install_datetime + INTERVAL 7 DAY) AS within_7d,
       count(*) FILTER (booked_at BETWEEN install_datetime AND install_datetime + INTERVAL 30 DAY) AS within_30d,
       count(*) FILTER (booked_at BETWEEN install_datetime AND install_datetime + INTERVAL 90 DAY) AS within_90d
FROM app_orders o
JOIN first_touch_installs USING (appmetrica_device_id)
WHERE o.date < DATE '$run_day'
GROUP BY source, ad_category
