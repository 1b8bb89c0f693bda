SELECT *,
       try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d)', 1) AS DATE) AS day,
       coalesce(date IS NOT NULL AND day IS NULL
                OR NOT regexp_full_match(clicks, ' *-?\d{1,9}(\.0+)? *')
                OR NOT regexp_full_match(cost, ' *-?\d{1,14}(\.\d{1,4})? *'), false) AS rejected
FROM ad_spend
