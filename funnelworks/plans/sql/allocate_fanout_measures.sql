-- DuckDB divides decimals as doubles, so shares are rounded in whole numbers of hundredths.
WITH facts AS MATERIALIZED (SELECT *, uuid() AS fact FROM merge_funnel_facts),
copies AS (
    SELECT fact, measure, (amount * 10000)::HUGEINT AS units,
           count(*) OVER (
               PARTITION BY measure, amount, date, source, ad_category, if(measure = 'am_bookings', spheres, '')
           ) AS n
    FROM (
        SELECT *, unnest(['clicks', 'ad_clicks', 'installs', 'am_bookings', 'cost']) AS measure,
               unnest([clicks, ad_clicks, installs, am_bookings, cost]) AS amount
        FROM facts
    )
),
shares AS (
    SELECT fact, map(
        list(measure),
        list(((sign(units) * ((2 * abs(units) + 100 * n) // (200 * n)))::DECIMAL(26, 0) * 0.01)::DECIMAL(28, 2))
    ) AS share
    FROM copies
    GROUP BY fact
)
SELECT facts.* EXCLUDE (fact) REPLACE (
    share['clicks'] AS clicks, share['ad_clicks'] AS ad_clicks, share['installs'] AS installs,
    share['am_bookings'] AS am_bookings, share['cost'] AS cost
)
FROM facts
JOIN shares USING (fact)
