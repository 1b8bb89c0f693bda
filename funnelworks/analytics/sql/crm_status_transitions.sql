WITH moves AS (
    SELECT a.status, b.status AS next_status, b.valid_from, (b.valid_from - a.valid_from)::INTEGER AS days
    FROM crm_status_history a
    JOIN crm_status_history b ON b.id = a.id AND b.valid_from = a.valid_to
)
SELECT date_trunc('month', valid_from)::DATE AS month, status, next_status, count(*) AS moves,
       list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS days_p50,
       list(days ORDER BY days)[(count(*) * 90 + 99) // 100] AS days_p90
FROM moves
GROUP BY month, status, next_status
