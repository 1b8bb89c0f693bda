SELECT id, date, source, ad_category, coalesce(c.sphere, o.sphere) AS spheres, bookings,
       o.* EXCLUDE (id, keydate, status, sphere)
FROM union_conversions c
LEFT JOIN dedupe_crm_orders o USING (id)
