WITH steps AS (
    SELECT *, regexp_extract_all(event_json, '"venue":"([^"]*)"', 1)[1] AS venue
    FROM distinct_events
    WHERE event_name IN ('venue_view', 'checkout_start') AND event_datetime < DATE '$run_day'
),
traced AS (
    SELECT id, venue, status, total, comission
    FROM app_orders o
    LEFT JOIN crm_current_state USING (id)
    LEFT JOIN steps s ON s.appmetrica_device_id = o.appmetrica_device_id AND event_name = 'checkout_start'
                     AND event_datetime BETWEEN booked_at - INTERVAL 1800 SECOND AND booked_at
    WHERE o.date < DATE '$run_day'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_datetime DESC, venue) = 1
)
SELECT venue,
       count(*) FILTER (event_name = 'venue_view') AS views,
       count(DISTINCT appmetrica_device_id) FILTER (event_name = 'venue_view') AS viewers,
       count(*) FILTER (event_name = 'checkout_start') AS checkouts,
       count(id) AS orders,
       count(*) FILTER (status IN $closed_status) AS closed,
       count(*) FILTER (status IN $cancelled_status) AS cancel,
       coalesce(sum(total) FILTER (status IN $closed_status), 0)::DECIMAL(28, 4) AS closed_total,
       coalesce(sum(comission) FILTER (status IN $closed_status), 0)::DECIMAL(28, 8) AS comission
FROM (FROM steps UNION ALL BY NAME FROM traced)
GROUP BY venue
