SELECT *,
       try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d)', 1) AS DATE) AS day,
       coalesce(date IS NOT NULL AND day IS NULL
                OR NOT regexp_full_match(visits, ' *-?\d{1,9}(\.0+)? *'), false) AS rejected
FROM web_sessions
