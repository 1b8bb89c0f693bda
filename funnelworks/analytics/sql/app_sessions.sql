WITH gaps AS (
    SELECT *, event_datetime - lag(event_datetime) OVER device > INTERVAL 1800 SECOND AS after_gap
    FROM distinct_events
    WHERE appmetrica_device_id IS NOT NULL
    WINDOW device AS (PARTITION BY appmetrica_device_id ORDER BY event_datetime)
),
visits AS (
    SELECT *, sum(if(after_gap, 1, 0)) OVER (PARTITION BY appmetrica_device_id ORDER BY event_datetime) AS visit
    FROM gaps
)
SELECT appmetrica_device_id, min(event_datetime) AS session_start, max(event_datetime) AS session_end,
       count(*) AS events,
       count(*) FILTER (event_name = 'venue_view') AS venue_views,
       count(*) FILTER (event_name IN $booking_event) AS bookings
FROM visits
GROUP BY appmetrica_device_id, visit
