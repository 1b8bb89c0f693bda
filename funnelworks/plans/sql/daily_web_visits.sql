SELECT date, visit_source AS source, 'web' AS ad_category, sum(visits)::BIGINT AS clicks
FROM load_web_sessions
GROUP BY ALL
