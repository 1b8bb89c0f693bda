WITH raw(table_name, day, rejected, content) AS (
    SELECT 'app_events', event_datetime::DATE, false, to_json(t) FROM app_events t
    UNION ALL SELECT 'installs', install_datetime::DATE, false, to_json(t) FROM installs t
    UNION ALL SELECT 'tracker_clicks', click_datetime::DATE, false, to_json(t) FROM tracker_clicks t
    UNION ALL SELECT 'web_sessions', day, rejected, to_json(t) FROM checked_web_sessions t
    UNION ALL SELECT 'ad_spend', day, rejected, to_json(t) FROM checked_ad_spend t
    UNION ALL SELECT 'crm_orders', day, rejected, to_json(t) FROM checked_crm_orders t
),
starts(table_name, first_day) AS (
    VALUES ('app_events', DATE '$report_start'), ('installs', DATE '$lookback_start'),
           ('tracker_clicks', DATE '$report_start'), ('web_sessions', DATE '$report_start'),
           ('ad_spend', DATE '-infinity'), ('crm_orders', DATE '$lookback_start')
)
SELECT table_name,
       count(content) AS input_rows,
       count(*) FILTER (rejected) AS rejected_rows,
       count(*) FILTER (NOT rejected AND day IS NULL) AS undated_rows,
       count(*) FILTER (NOT rejected AND day < first_day) AS early_rows,
       count(*) FILTER (NOT rejected AND day >= first_day) AS usable_rows,
       count(*) FILTER (NOT rejected AND day >= DATE '$run_day') AS unfinished_rows,
       count(content) - count(DISTINCT content) AS repeated_rows,
       DATE '$run_day' - DATE '$report_start'
           - count(DISTINCT day) FILTER (NOT rejected AND day >= DATE '$report_start' AND day < DATE '$run_day')
           AS missing_days
FROM starts
LEFT JOIN raw USING (table_name)
GROUP BY table_name
