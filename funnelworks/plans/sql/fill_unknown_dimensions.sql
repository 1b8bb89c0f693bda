SELECT * REPLACE (
    coalesce(source, 'Не определено') AS source,
    coalesce(ad_category, 'Не определено') AS ad_category,
    coalesce(spheres, 'Не определена') AS spheres
)
FROM allocate_fanout_measures
