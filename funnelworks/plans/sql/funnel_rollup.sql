WITH totals AS (
    SELECT date, source, ad_category, spheres,
           coalesce(sum(COLUMNS(* EXCLUDE (date, source, ad_category, spheres))), 0)
    FROM fill_unknown_dimensions
    GROUP BY date, source, ad_category, spheres
)
SELECT date, source,
       if(source IN $paid_sources, 'Реклама', 'Не реклама') AS ad_no_ad,
       ad_category, spheres,
       round(COLUMNS(['clicks', 'ad_clicks', 'installs']))::BIGINT,
       round(ym_bookings + am_bookings)::BIGINT AS bookings,
       round(cost)::BIGINT AS cost,
       COLUMNS(['closed', 'cancel'])::BIGINT,
       COLUMNS('total')::DECIMAL(28, 4),
       comission::DECIMAL(28, 8) AS comission
FROM totals
