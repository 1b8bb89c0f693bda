WITH tracked AS (
    SELECT id, 'app' AS origin, o.date, source, ad_category, sphere
    FROM app_orders o
    LEFT JOIN first_touch_installs USING (appmetrica_device_id)
    UNION ALL
    SELECT id, 'web', date, order_source, 'web', NULL
    FROM load_web_sessions
    WHERE length(id) > 10 AND id NOT IN (SELECT id FROM app_orders)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY date, order_source) = 1
)
SELECT id, origin, t.date, source, ad_category, coalesce(s.sphere, t.sphere) AS sphere, status, total, comission
FROM tracked t
LEFT JOIN crm_current_state s USING (id)
