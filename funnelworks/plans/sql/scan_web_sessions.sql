SELECT day AS date, id, device_category, utm_source, traffic_source, try_cast(visits AS BIGINT) AS visits
FROM checked_web_sessions
WHERE NOT rejected AND day >= DATE '$report_start'
