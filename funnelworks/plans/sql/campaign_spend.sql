SELECT date, source, campaign, ad_category, sum(clicks)::BIGINT AS clicks, sum(cost)::DECIMAL(28, 4) AS cost
FROM load_ad_spend
GROUP BY ALL
