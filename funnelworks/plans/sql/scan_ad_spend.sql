SELECT day AS date, source, campaign, try_cast(clicks AS BIGINT) AS clicks, try_cast(cost AS DECIMAL(18, 4)) AS cost
FROM checked_ad_spend
WHERE NOT rejected AND day IS NOT NULL
