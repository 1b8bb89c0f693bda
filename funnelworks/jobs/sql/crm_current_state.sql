SELECT id, date, status, basesphere, sphere, total, sourcetype, comission,
       min(date) OVER (PARTITION BY id) AS first_date
FROM load_crm_orders
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY date DESC, status DESC, total DESC, basesphere DESC, sourcetype DESC
) = 1
