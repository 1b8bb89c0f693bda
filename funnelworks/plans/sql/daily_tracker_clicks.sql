SELECT date, source, ad_category, count(*) AS clicks FROM load_tracker_clicks GROUP BY ALL
