WITH arrivals(table_name, happened, received) AS (
    SELECT 'app_events', event_datetime, event_receive_datetime FROM app_events
    UNION ALL SELECT 'installs', install_datetime, install_receive_datetime FROM installs
),
delays AS (
    SELECT table_name, happened::DATE AS date, (epoch_us(received) - epoch_us(happened)) // 1000000 AS delay
    FROM arrivals
    WHERE happened >= DATE '$report_start' AND received IS NOT NULL
)
SELECT table_name, date, count(*) AS row_count,
       count(*) FILTER (delay < 0) AS negative_rows,
       count(*) FILTER (delay > 3600) AS over_hour,
       count(*) FILTER (delay > 86400) AS over_day,
       count(*) FILTER (delay > 604800) AS over_week,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS delay_p50,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS delay_p99
FROM delays
GROUP BY table_name, date
