WITH campaigns AS (
    SELECT date_trunc('month', date)::DATE AS month, source, campaign,
           coalesce(sum(cost), 0)::DECIMAL(28, 4) AS cost, coalesce(sum(clicks), 0)::BIGINT AS clicks
    FROM load_ad_spend
    WHERE date < DATE '$run_day' AND campaign IS NOT NULL
    GROUP BY ALL
)
SELECT month, source, (row_number() OVER (PARTITION BY month, source ORDER BY cost DESC, campaign))::INTEGER AS place,
       campaign, cost, clicks,
       cost::DOUBLE / nullif(clicks, 0) AS cost_per_click,
       cost::DOUBLE / nullif(sum(cost) OVER (PARTITION BY month, source), 0) AS cost_share
FROM campaigns
QUALIFY place <= 10
