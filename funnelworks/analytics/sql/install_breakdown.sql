WITH dated AS (
    SELECT install_datetime::DATE AS date, source, ad_category, installs AS copies,
           CASE WHEN appmetrica_device_id IS NULL THEN 'anonymous' WHEN number = 1 THEN 'new' ELSE 'again' END AS kind
    FROM install_sequence
    WHERE installs > 0
    UNION ALL BY NAME
    SELECT date, source, ad_category, cost AS spent FROM daily_ad_spend
)
SELECT date_trunc('month', date)::DATE AS month, source, ad_category,
       sum(copies)::BIGINT AS installs,
       installs - count(kind) AS repeats,
       count(*) FILTER (kind = 'anonymous') AS anonymous,
       count(*) FILTER (kind = 'new') AS new_devices,
       count(*) FILTER (kind = 'again') AS reinstalls,
       coalesce(sum(spent), 0)::DECIMAL(28, 4) AS cost,
       cost / installs AS cost_per_install,
       cost / nullif(new_devices, 0) AS cost_per_new_device
FROM dated
WHERE date >= DATE '$report_start' AND date < DATE '$run_day'
GROUP BY month, source, ad_category
HAVING count(kind) > 0
