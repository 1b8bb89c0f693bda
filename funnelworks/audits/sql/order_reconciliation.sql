WITH sightings AS (
    SELECT id, date, 'app' AS place FROM booking_events WHERE is_valid
    UNION ALL SELECT id, date, 'web' FROM scan_web_sessions
    UNION ALL SELECT id, date, 'crm' FROM scan_crm_orders
)
SELECT id, min(date) AS first_date,
       count(*) FILTER (place = 'app') AS app_rows,
       count(*) FILTER (place = 'web') AS web_rows,
       count(*) FILTER (place = 'crm') AS crm_rows,
       CASE WHEN crm_rows = 0 THEN 'missing_in_crm'
            WHEN app_rows = 0 AND web_rows = 0 THEN 'untracked'
            WHEN app_rows > 0 AND web_rows > 0 THEN 'both_platforms'
            WHEN app_rows > 1 OR web_rows > 1 THEN 'repeated'
            ELSE 'matched' END AS finding
FROM sightings
WHERE id IS NOT NULL
GROUP BY id
