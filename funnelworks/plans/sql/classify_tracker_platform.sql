SELECT tracker_name, ad_category, count(*) AS row_count
FROM (SELECT * FROM load_installs UNION ALL BY NAME SELECT * FROM load_tracker_clicks)
GROUP BY ALL
