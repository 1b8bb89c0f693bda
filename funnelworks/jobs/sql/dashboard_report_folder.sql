WITH first_run AS (
    WITH app_events AS (SELECT * FROM main.app_events WHERE event_receive_datetime < DATE '$run_day' - 2),
    installs AS (SELECT * FROM main.installs WHERE install_receive_datetime < DATE '$run_day' - 2),
    tracker_clicks AS (SELECT * FROM main.tracker_clicks WHERE click_datetime < DATE '$run_day' - 2),
    web_sessions AS (SELECT * FROM main.web_sessions WHERE ltrim(date, ' ') < (DATE '$run_day' - 2)::VARCHAR),
    ad_spend AS (SELECT * FROM main.ad_spend WHERE ltrim(date, ' ') < (DATE '$run_day' - 2)::VARCHAR),
    crm_orders AS (SELECT * FROM main.crm_orders WHERE ltrim(date, ' ') < (DATE '$run_day' - 2)::VARCHAR)
    SELECT * FROM ($funnel_report) WHERE date < DATE '$run_day' - 2
)
SELECT 'first' AS stage, * FROM first_run
UNION ALL SELECT 'refresh', * FROM ($funnel_report)
UNION ALL SELECT unnest(['backfill', 'rerun']), * FROM ($funnel_report_backfill)
