SELECT basesphere, sphere, count(*) AS row_count FROM load_crm_orders GROUP BY ALL
