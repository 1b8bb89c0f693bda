WITH days AS (
    SELECT date_trunc('month', DATE '$run_day' - 1)::DATE AS second_day,
           (second_day - INTERVAL 1 MONTH)::DATE AS first_day
),
first_run AS (
    WITH app_events AS (SELECT t.* FROM main.app_events t, days WHERE event_receive_datetime < first_day),
    installs AS (SELECT t.* FROM main.installs t, days WHERE install_receive_datetime < first_day),
    web_sessions AS (SELECT t.* FROM main.web_sessions t, days WHERE ltrim(date, ' ') < first_day::VARCHAR),
    crm_orders AS (SELECT t.* FROM main.crm_orders t, days WHERE ltrim(date, ' ') < first_day::VARCHAR)
    SELECT 1 AS run, * FROM ($credited_orders)
),
second_run AS (
    WITH app_events AS (SELECT t.* FROM main.app_events t, days WHERE event_receive_datetime < second_day),
    installs AS (SELECT t.* FROM main.installs t, days WHERE install_receive_datetime < second_day),
    web_sessions AS (SELECT t.* FROM main.web_sessions t, days WHERE ltrim(date, ' ') < second_day::VARCHAR),
    crm_orders AS (SELECT t.* FROM main.crm_orders t, days WHERE ltrim(date, ' ') < second_day::VARCHAR)
    SELECT 2 AS run, * FROM ($credited_orders)
),
runs AS (SELECT unnest([1, 2, 3]) AS run, unnest([first_day, second_day, DATE '$run_day']) AS run_day FROM days),
conversions AS (
    SELECT run, source, id, {date: date, status: status, total: total, comission: comission} AS told
    FROM (FROM first_run UNION ALL FROM second_run UNION ALL SELECT 3, * FROM ($credited_orders))
    JOIN runs USING (run)
    WHERE date < run_day AND source IN $paid_sources AND (status IS NULL OR status NOT IN $cancelled_status)
)
SELECT run_day, source, id,
       CASE WHEN old.told IS NULL THEN 'add' WHEN new.told IS NULL THEN 'retract' ELSE 'restate' END AS action,
       unnest(coalesce(new.told, old.told))
FROM conversions new
FULL JOIN (SELECT * REPLACE (run + 1 AS run) FROM conversions) old USING (run, source, id)
JOIN runs USING (run)
WHERE new.told IS DISTINCT FROM old.told
