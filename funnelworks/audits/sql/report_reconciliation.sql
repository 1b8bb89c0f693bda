WITH inputs(date, measure, amount) AS (
    SELECT date, 'clicks', clicks FROM union_traffic
    UNION ALL SELECT date, 'ad_clicks', clicks FROM daily_ad_spend
    UNION ALL SELECT date, 'cost', cost FROM daily_ad_spend
    UNION ALL SELECT date, 'installs', installs FROM daily_installs
    UNION ALL SELECT date, 'bookings', bookings FROM daily_app_bookings
    UNION ALL SELECT date, 'bookings', bookings FROM count_web_bookings
),
published AS (
    SELECT date, measure, sum(amount)::BIGINT AS reported
    FROM funnel_report UNPIVOT (amount FOR measure IN (clicks, ad_clicks, installs, bookings, cost))
    GROUP BY ALL
)
SELECT date, measure, coalesce(sum(amount), 0)::DECIMAL(28, 4) AS expected, reported,
       (reported - coalesce(sum(amount), 0))::DECIMAL(28, 4) AS drift
FROM published
LEFT JOIN inputs USING (date, measure)
GROUP BY date, measure, reported
