WITH days AS (
    SELECT *, unnest(range(DATE '$report_start', DATE '$run_day', INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT source, ad_category FROM union_traffic)
),
series AS (
    SELECT d.*, coalesce(t.clicks, 0) AS clicks,
           list(coalesce(t.clicks, 0)) OVER (
               PARTITION BY d.source, d.ad_category ORDER BY d.date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
           ) AS history
    FROM days d
    LEFT JOIN union_traffic t
        ON t.date = d.date AND t.source IS NOT DISTINCT FROM d.source AND t.ad_category = d.ad_category
),
centred AS (SELECT *, list_median(history) AS baseline FROM series WHERE len(history) = 28)
SELECT date, source, ad_category, clicks, baseline,
       list_median([abs(earlier - baseline) FOR earlier IN history]) AS spread,
       if(clicks > baseline, 'spike', 'drop') AS direction
FROM centred
WHERE abs(clicks - baseline) > 3 * greatest(spread, 2)
