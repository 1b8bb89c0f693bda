WITH activity AS (
    SELECT DISTINCT appmetrica_device_id AS device, event_datetime::DATE AS day,
           min(event_datetime::DATE) OVER (PARTITION BY appmetrica_device_id) AS first_day
    FROM app_events
),
days AS (SELECT unnest(range(DATE '$report_start', DATE '$run_day', INTERVAL 1 DAY))::DATE AS date)
SELECT date,
       count(DISTINCT device) FILTER (day = date) AS active_1d,
       count(DISTINCT device) FILTER (day > date - 7) AS active_7d,
       count(DISTINCT device) AS active_30d,
       count(DISTINCT device) FILTER (first_day = date) AS new_devices,
       active_1d / nullif(active_30d, 0) AS stickiness
FROM days
LEFT JOIN activity ON day BETWEEN date - 29 AND date
GROUP BY date
