SELECT date, source, ad_category, sum(COLUMNS(['bookings', 'cost', 'comission']))::BIGINT
FROM funnel_report
WHERE date >= DATE '$report_start'
GROUP BY ALL
