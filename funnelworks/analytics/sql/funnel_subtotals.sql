SELECT date_trunc('month', date)::DATE AS month, source, ad_no_ad, ad_category, spheres,
       sum(COLUMNS(* EXCLUDE (date, source, ad_no_ad, ad_category, spheres)))::BIGINT
FROM funnel_report
GROUP BY CUBE (month, source, ad_no_ad, ad_category, spheres)
HAVING count(*) > 0
