SELECT date, sphere, count(*) AS orders,
       count(*) FILTER (status IN $closed_status) AS closed,
       count(*) FILTER (status IN $cancelled_status) AS cancel,
       coalesce(sum(total) FILTER (status IN $closed_status), 0)::DECIMAL(28, 4) AS closed_total,
       coalesce(sum(comission) FILTER (status IN $closed_status), 0)::DECIMAL(28, 8) AS comission
FROM crm_current_state
GROUP BY ALL
