WITH minutes AS (
    SELECT date, source, ad_category, tracker_name, date_trunc('minute', click_datetime) AS minute_start,
           count(*) AS seen
    FROM load_tracker_clicks
    GROUP BY ALL
)
SELECT date, source, ad_category, sum(seen)::BIGINT AS clicks,
       coalesce(sum(seen - ceil(usual_clicks)), 0)::BIGINT AS flood_clicks,
       sum(coalesce(ceil(usual_clicks), seen))::BIGINT AS adjusted_clicks
FROM minutes
LEFT JOIN click_bursts USING (tracker_name, minute_start)
GROUP BY date, source, ad_category
