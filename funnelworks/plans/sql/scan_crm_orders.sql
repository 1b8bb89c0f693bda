SELECT id, day AS date, try_cast(status AS INTEGER) AS status, basesphere,
       try_cast(total AS DECIMAL(18, 4)) AS total, sourcetype
FROM checked_crm_orders
WHERE NOT rejected AND day >= DATE '$lookback_start'
