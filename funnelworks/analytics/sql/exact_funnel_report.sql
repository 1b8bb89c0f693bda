WITH sides AS (
    SELECT * FROM union_traffic
    UNION ALL BY NAME SELECT * RENAME (clicks AS ad_clicks) FROM daily_ad_spend
    UNION ALL BY NAME SELECT install_datetime::DATE AS date, source, ad_category, number FROM install_sequence
    UNION ALL BY NAME SELECT * FROM credited_orders
)
SELECT date, coalesce(label, source) AS source, ad_category,
       coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(ad_clicks), 0)::BIGINT AS ad_clicks,
       coalesce(sum(cost), 0)::DECIMAL(28, 4) AS cost,
       count(number) AS installs,
       count(id) AS orders,
       count(*) FILTER (status IN $closed_status) AS closed,
       count(*) FILTER (status IN $cancelled_status) AS cancel,
       coalesce(sum(total) FILTER (status IN $closed_status), 0)::DECIMAL(28, 4) AS closed_total,
       coalesce(sum(comission), 0)::DECIMAL(28, 8) AS comission
FROM sides
LEFT JOIN source_labels USING (source)
WHERE date >= DATE '$report_start' AND date < DATE '$run_day'
GROUP BY ALL
