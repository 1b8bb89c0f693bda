SELECT tracker_name, date_trunc('minute', click_datetime) AS minute_start, count(*) AS clicks,
       median(count(*)) OVER (PARTITION BY tracker_name) AS usual_clicks
FROM scan_tracker_clicks
WHERE tracker_name IS NOT NULL
GROUP BY tracker_name, minute_start
QUALIFY clicks >= 20 AND clicks >= 5 * usual_clicks
