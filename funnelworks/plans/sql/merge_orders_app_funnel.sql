SELECT date, source, ad_category, spheres, installs, o.bookings AS ym_bookings, a.bookings AS am_bookings,
       o.* EXCLUDE (id, date, source, ad_category, spheres, bookings)
FROM enrich_with_crm o
FULL JOIN (SELECT *, sphere AS spheres FROM merge_bookings_installs) a USING (date, source, ad_category, spheres)
