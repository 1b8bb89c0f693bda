SELECT id, date AS keydate, status, sourcetype, basesphere, sphere,
       count(id) FILTER (status IN $closed_status) AS closed,
       count(id) FILTER (status IN $cancelled_status) AS cancel,
       sum(if(status IN $closed_status, o.total, 0))::DECIMAL(28, 4) AS closed_total,
       sum(if(status IN $cancelled_status, o.total, 0))::DECIMAL(28, 4) AS cancel_total,
       sum(o.total)::DECIMAL(28, 4) AS total,
       comission
FROM load_crm_orders o
GROUP BY ALL
