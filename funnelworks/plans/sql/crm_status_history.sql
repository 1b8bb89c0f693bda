WITH changes AS (
    SELECT id, date, max(o.status) AS status, lag(max(o.status)) OVER (PARTITION BY id ORDER BY date) AS previous_status
    FROM load_crm_orders o
    WHERE id IS NOT NULL AND o.status IS NOT NULL
    GROUP BY id, date
)
SELECT id, date AS valid_from, lead(date) OVER (PARTITION BY id ORDER BY date) AS valid_to,
       status, previous_status, date = max(date) OVER (PARTITION BY id) AS is_current
FROM changes
WHERE status IS DISTINCT FROM previous_status
