SELECT o.*, coalesce(v.sphere, 'нет') AS sphere,
       if(status IN $closed_status AND v.rate IS NOT NULL, total::DECIMAL(28, 4) * v.rate, 0)::DECIMAL(28, 8) AS comission
FROM scan_crm_orders o
LEFT JOIN venue_spheres v ON v.basesphere = o.basesphere
