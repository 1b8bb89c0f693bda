WITH losing AS (
    SELECT *, date - (row_number() OVER (PARTITION BY source, ad_category ORDER BY date))::INTEGER AS streak
    FROM daily_channel_totals
    WHERE cost > 0 AND cost > comission
)
SELECT source, ad_category, min(date) AS first_date, max(date) AS last_date, count(*)::INTEGER AS days,
       sum(cost)::BIGINT AS cost, sum(comission)::BIGINT AS comission, sum(bookings)::BIGINT AS bookings,
       max(date) = DATE '$run_day' - 1 AS is_ongoing
FROM losing
GROUP BY source, ad_category, streak
HAVING count(*) >= 3
