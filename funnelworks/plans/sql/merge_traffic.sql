SELECT date, source, ad_category, spheres, clicks, f.* EXCLUDE (date, source, ad_category, spheres)
FROM merge_orders_app_funnel f
FULL JOIN union_traffic USING (date, source, ad_category)
