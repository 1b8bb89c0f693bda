SELECT date, source, ad_category, sphere, installs, coalesce(bookings, 0) AS bookings
FROM daily_app_bookings
FULL JOIN daily_installs USING (date, source, ad_category)
