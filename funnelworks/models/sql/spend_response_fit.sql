WITH days AS (
    SELECT *, unnest(range(DATE '$report_start', DATE '$run_day', INTERVAL 1 DAY))::DATE AS date
    FROM (
        SELECT DISTINCT source, ad_category
        FROM daily_ad_spend
        WHERE source IS NOT NULL AND date >= DATE '$report_start' AND date < DATE '$run_day'
    )
),
observations AS (
    SELECT source, ad_category, date, coalesce(cost, 0) AS x, count(id) AS y
    FROM days
    LEFT JOIN daily_ad_spend USING (date, source, ad_category)
    LEFT JOIN credited_orders USING (date, source, ad_category)
    GROUP BY ALL
)
SELECT source, ad_category, sum(x)::DECIMAL(28, 4) AS cost, sum(y)::BIGINT AS orders,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM observations
GROUP BY source, ad_category
