WITH published AS (
    WITH app_events AS (SELECT * FROM main.app_events WHERE event_receive_datetime < DATE '$run_day' - 14),
    installs AS (SELECT * FROM main.installs WHERE install_receive_datetime < DATE '$run_day' - 14),
    tracker_clicks AS (SELECT * FROM main.tracker_clicks WHERE click_datetime < DATE '$run_day' - 14),
    web_sessions AS (SELECT * FROM main.web_sessions WHERE ltrim(date, ' ') < (DATE '$run_day' - 14)::VARCHAR),
    ad_spend AS (SELECT * FROM main.ad_spend WHERE ltrim(date, ' ') < (DATE '$run_day' - 14)::VARCHAR),
    crm_orders AS (SELECT * FROM main.crm_orders WHERE ltrim(date, ' ') < (DATE '$run_day' - 14)::VARCHAR)
    SELECT * FROM ($funnel_rollup)
)
SELECT date, source, ad_category, spheres,
       CASE WHEN o.installs IS NULL THEN 'added' WHEN n.installs IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.installs AS old_installs, n.installs AS new_installs,
       o.bookings AS old_bookings, n.bookings AS new_bookings,
       o.closed AS old_closed, n.closed AS new_closed,
       o.comission AS old_comission, n.comission AS new_comission
FROM published o
FULL JOIN ($funnel_rollup) n USING (date, source, ad_category, spheres)
WHERE date < DATE '$run_day' - 14
  AND (o.installs, o.bookings, o.closed, o.comission) IS DISTINCT FROM (n.installs, n.bookings, n.closed, n.comission)
