SELECT date, source, ad_category, count(*) AS clicks, max(click_datetime) AS last_click
FROM load_tracker_clicks
GROUP BY ALL
