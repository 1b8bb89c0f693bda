WITH corrected AS (
    WITH source_rules AS (
        SELECT * REPLACE (row_number() OVER (ORDER BY source NOT IN ('vk_posev', 'tg_posev'), rule_id) AS rule_id)
        FROM main.source_rules
    )
    SELECT * FROM ($funnel_report)
)
SELECT * FROM corrected WHERE date BETWEEN DATE '2022-12-01' AND DATE '2022-12-31'
UNION ALL
SELECT * FROM ($funnel_report) WHERE date NOT BETWEEN DATE '2022-12-01' AND DATE '2022-12-31'
