WITH credits AS (
    SELECT source, 1 AS first_touch FROM app_orders JOIN first_touch_installs USING (appmetrica_device_id)
    UNION ALL BY NAME
    SELECT cluster_source AS source, 1 AS customer_first_touch
    FROM app_orders JOIN device_identity_clusters USING (appmetrica_device_id)
    WHERE cluster_id IN (
        SELECT cluster_id FROM device_identity_clusters JOIN first_touch_installs USING (appmetrica_device_id)
    )
    UNION ALL BY NAME
    SELECT last_source AS source, 1 AS last_touch FROM last_touch_attribution WHERE touch_datetime IS NOT NULL
    UNION ALL BY NAME SELECT * EXCLUDE (touches) FROM multi_touch_attribution
)
SELECT source, count(COLUMNS('_touch')), coalesce(sum(COLUMNS('_credit')), 0)
FROM credits
GROUP BY source
