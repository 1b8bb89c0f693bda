SELECT date, source, ad_category, spheres, f.clicks, s.clicks AS ad_clicks, installs, ym_bookings, am_bookings, cost,
       closed, cancel, closed_total, cancel_total, total, comission
FROM merge_traffic f
FULL JOIN daily_ad_spend s USING (date, source, ad_category)
