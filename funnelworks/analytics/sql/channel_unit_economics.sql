WITH monthly AS (
    SELECT date_trunc('month', date)::DATE AS month, source, ad_category,
           sum(COLUMNS(['clicks', 'ad_clicks', 'installs', 'bookings', 'closed']))::BIGINT,
           sum(COLUMNS(['cost', 'comission']))::BIGINT
    FROM funnel_report
    WHERE date >= DATE '$report_start'
    GROUP BY ALL
)
SELECT *,
       cost / nullif(ad_clicks, 0) AS cost_per_click,
       cost / nullif(installs, 0) AS cost_per_install,
       cost / nullif(bookings, 0) AS cost_per_booking,
       installs / nullif(clicks, 0) AS install_rate,
       bookings / nullif(clicks, 0) AS booking_rate,
       closed / nullif(bookings, 0) AS close_rate,
       comission / nullif(cost, 0) AS return_on_spend
FROM monthly
