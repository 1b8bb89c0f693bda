WITH both_counts AS (
    SELECT date, source, ad_category, closed AS counted, comission AS earned FROM enrich_with_crm
    UNION ALL BY NAME
    SELECT date, source, ad_category, status, comission AS earned_once FROM credited_orders
)
SELECT date_trunc('month', date)::DATE AS month, source, ad_category,
       coalesce(sum(counted), 0)::BIGINT AS reported_closed,
       count(*) FILTER (status IN $closed_status) AS closed,
       coalesce(sum(earned), 0)::DECIMAL(28, 8) AS reported_comission,
       coalesce(sum(earned_once), 0)::DECIMAL(28, 8) AS comission,
       (reported_comission - comission) / nullif(comission, 0) AS overstatement
FROM both_counts
WHERE date >= DATE '$report_start' AND date < DATE '$run_day'
GROUP BY month, source, ad_category
