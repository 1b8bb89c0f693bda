WITH lags AS (
    SELECT source, ad_category, min(epoch_us(event_datetime) - epoch_us(install_datetime)) // 1000000 AS lag
    FROM first_touch_installs i
    LEFT JOIN booking_events b
        ON b.appmetrica_device_id = i.appmetrica_device_id AND is_valid
        AND event_datetime >= install_datetime AND event_datetime < DATE '$run_day'
    WHERE i.date >= DATE '$report_start' AND i.date < DATE '$run_day'
    GROUP BY i.appmetrica_device_id, source, ad_category
)
SELECT source, ad_category, count(*) AS devices, count(lag) AS bookers, count(*) FILTER (lag <= 86400) AS within_day,
       list(lag ORDER BY lag)[(count(lag) * 50 + 99) // 100] AS lag_p50,
       list(lag ORDER BY lag)[(count(lag) * 90 + 99) // 100] AS lag_p90
FROM lags
GROUP BY source, ad_category
