SELECT date, source, ad_category, sum(clicks)::BIGINT AS clicks, sum(cost)::DECIMAL(28, 4) AS cost
FROM load_ad_spend
WHERE date <= DATE '$run_day'
GROUP BY ALL
