WITH days AS (
    SELECT unnest(range(DATE '$report_start', DATE '$run_day', INTERVAL 1 DAY))::DATE AS date, *
    FROM (SELECT DISTINCT source, ad_category FROM daily_channel_totals)
)
SELECT d.*,
       sum(if(t.date = d.date, t.bookings, 0))::BIGINT AS bookings,
       sum(if(t.date = d.date, t.cost, 0))::BIGINT AS cost,
       sum(if(d.date - t.date < 7, t.bookings, 0))::BIGINT AS bookings_7d,
       sum(if(d.date - t.date < 7, t.cost, 0))::BIGINT AS cost_7d,
       sum(if(d.date - t.date < 28, t.bookings, 0))::BIGINT AS bookings_28d,
       sum(if(t.date >= date_trunc('month', d.date), t.cost, 0))::BIGINT AS cost_month_to_date,
       if(d.date >= DATE '$report_start' + 13,
          bookings_7d / nullif(sum(t.bookings) FILTER (d.date - t.date BETWEEN 7 AND 13), 0) - 1,
          NULL) AS weekly_change
FROM days d
LEFT JOIN daily_channel_totals t ON t.source = d.source AND t.ad_category = d.ad_category AND t.date <= d.date
GROUP BY d.date, d.source, d.ad_category
