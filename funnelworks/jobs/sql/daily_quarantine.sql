WITH checked AS (
    SELECT 'web_sessions' AS table_name, * FROM checked_web_sessions
    UNION ALL BY NAME SELECT 'ad_spend' AS table_name, * FROM checked_ad_spend
    UNION ALL BY NAME SELECT 'crm_orders' AS table_name, * FROM checked_crm_orders
)
SELECT * EXCLUDE (day, rejected),
       concat_ws(',',
           if(NOT regexp_full_match(clicks, ' *-?\d{1,9}(\.0+)? *'), 'clicks', NULL),
           if(NOT regexp_full_match(cost, ' *-?\d{1,14}(\.\d{1,4})? *'), 'cost', NULL),
           if(date IS NOT NULL AND day IS NULL, 'date', NULL),
           if(NOT regexp_full_match(status, ' *-?\d{1,9}(\.0+)? *'), 'status', NULL),
           if(NOT regexp_full_match(total, ' *-?\d{1,14}(\.\d{1,4})? *'), 'total', NULL),
           if(NOT regexp_full_match(visits, ' *-?\d{1,9}(\.0+)? *'), 'visits', NULL)) AS reason,
       if(day < DATE '$run_day', greatest(day + 1, DATE '$run_day' - 2), DATE '$run_day') AS first_run,
       count(*) AS copies
FROM checked
WHERE rejected
GROUP BY ALL
