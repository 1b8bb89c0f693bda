WITH ledger AS (
    SELECT id, keydate AS date, status, sphere, total, comission FROM dedupe_crm_orders WHERE id IS NOT NULL
),
typical AS (
    SELECT sphere, list(round(total)::BIGINT ORDER BY total)[(count(*) + 1) // 2] AS typical_total
    FROM ledger
    WHERE total > 0
    GROUP BY sphere
)
SELECT id, date, status, sphere, total, comission, typical_total
FROM ledger
LEFT JOIN typical USING (sphere)
WHERE total < 0 OR total > 50 * typical_total
