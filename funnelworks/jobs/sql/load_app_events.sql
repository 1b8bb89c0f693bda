SELECT *, event_datetime::DATE AS date,
       regexp_extract_all(event_json, $order_id_pattern, 1)[1] AS id,
       regexp_extract_all(event_json, $sphere_pattern, 1)[1] AS sphere
FROM scan_app_events
