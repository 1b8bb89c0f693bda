SELECT date_trunc('month', first_date)::DATE AS month, sphere, sourcetype,
       count(*) AS orders,
       count(*) FILTER (status IN $closed_status) AS closed,
       count(*) FILTER (status IN $cancelled_status) AS cancel,
       count(*) - closed - cancel AS still_open,
       cancel / nullif(closed + cancel, 0) AS cancel_rate,
       coalesce(sum(total) FILTER (status IN $closed_status), 0)::DECIMAL(28, 4) AS closed_total,
       coalesce(sum(comission) FILTER (status IN $closed_status), 0)::DECIMAL(28, 8) AS comission,
       median(date - first_date) FILTER (status IN $closed_status) AS median_days_to_close
FROM crm_current_state
GROUP BY month, sphere, sourcetype
