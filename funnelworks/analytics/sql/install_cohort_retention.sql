WITH targets AS (
    SELECT *, unnest([1, 7, 14, 30]) AS day_number
    FROM first_touch_installs
    WHERE date >= DATE '$report_start' AND date < DATE '$run_day'
),
judged AS (
    SELECT *, date + day_number < DATE '$run_day' AS is_due,
           EXISTS (
               SELECT 1 FROM app_events e
               WHERE e.appmetrica_device_id = t.appmetrica_device_id AND e.event_datetime::DATE = t.date + t.day_number
           ) AS came_back
    FROM targets t
)
SELECT date_trunc('week', date)::DATE AS cohort_week, source, day_number,
       count(*) FILTER (is_due) AS eligible,
       count(*) FILTER (is_due AND came_back) AS retained,
       retained / nullif(eligible, 0) AS retention
FROM judged
GROUP BY cohort_week, source, day_number
