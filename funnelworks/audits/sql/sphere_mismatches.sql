SELECT id, o.date, o.sphere AS app_sphere, s.sphere AS crm_sphere, comission,
       o.sphere IN (SELECT sphere FROM venue_spheres) AS app_is_listed,
       s.sphere IN (SELECT sphere FROM venue_spheres) AS crm_is_listed
FROM app_orders o
JOIN crm_current_state s USING (id)
WHERE o.sphere != s.sphere
