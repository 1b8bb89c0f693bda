WITH aged AS (
    SELECT origin, o.sphere, o.comission AS earned, s.date - o.date AS days_to_close,
           unnest([0, 1, 3, 7, 14, 30]) AS age_days
    FROM credited_orders o
    JOIN crm_current_state s USING (id)
    WHERE o.status IN $closed_status AND o.date + 30 < DATE '$run_day'
)
SELECT origin, sphere, age_days,
       count(*) FILTER (days_to_close <= age_days) AS closed,
       coalesce(sum(earned) FILTER (days_to_close <= age_days), 0)::DECIMAL(28, 8) AS comission,
       closed / count(*) AS closed_share
FROM aged
GROUP BY origin, sphere, age_days
