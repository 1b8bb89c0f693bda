WITH arrivals(measure, date, received_on) AS (
    SELECT 'bookings', date, event_receive_datetime::DATE FROM load_app_events
    WHERE event_name IN $booking_event AND length(id) > 10
    UNION ALL
    SELECT 'installs', date, install_receive_datetime::DATE FROM load_installs WHERE install_timestamp IS NOT NULL
),
known AS (
    SELECT measure, date, DATE '$run_day' - 1 - date AS age, received_on - date AS delay
    FROM arrivals
    WHERE date >= DATE '$report_start' AND date < DATE '$run_day' AND received_on < DATE '$run_day'
),
recent AS (
    SELECT measure, date, count(*) AS received,
           (
               SELECT avg((s.delay <= r.age)::INTEGER) FROM known s
               WHERE s.measure = r.measure AND s.age >= 35 AND s.delay <= 35
           ) AS completeness
    FROM known r
    WHERE age < 35
    GROUP BY measure, date, age
)
SELECT *, received / nullif(completeness, 0) AS expected FROM recent
