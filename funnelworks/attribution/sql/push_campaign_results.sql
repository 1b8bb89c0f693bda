WITH opened AS (
    SELECT *, event_datetime::DATE AS date, regexp_extract_all(event_json, '"push":"([^"]*)"', 1)[1] AS campaign
    FROM distinct_events
    WHERE event_name = 'push_open' AND event_datetime < DATE '$run_day'
),
traced AS (
    SELECT id, p.date, campaign, status, comission
    FROM app_orders o
    LEFT JOIN crm_current_state USING (id)
    JOIN opened p ON p.appmetrica_device_id = o.appmetrica_device_id
                 AND event_datetime BETWEEN booked_at - INTERVAL 24 HOUR AND booked_at
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_datetime DESC, campaign) = 1
)
SELECT date, campaign,
       count(event_name) AS opens,
       count(DISTINCT appmetrica_device_id) AS devices,
       count(id) AS orders,
       count(*) FILTER (status IN $closed_status) AS closed,
       coalesce(sum(comission) FILTER (status IN $closed_status), 0)::DECIMAL(28, 8) AS comission
FROM (FROM opened UNION ALL BY NAME FROM traced)
GROUP BY date, campaign
