WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY date, device_category, utm_source, traffic_source) AS place
    FROM load_web_sessions
    WHERE date < DATE '$run_day'
),
totals AS (
    SELECT date_trunc('month', date)::DATE AS month, visit_source AS source, device_category,
           coalesce(sum(visits), 0)::BIGINT AS visits,
           count(*) FILTER (length(id) > 10 AND place = 1) AS orders
    FROM numbered
    GROUP BY ALL
)
SELECT *, orders / nullif(visits, 0) AS conversion FROM totals
