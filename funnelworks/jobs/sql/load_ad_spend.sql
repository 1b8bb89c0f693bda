SELECT *, if(regexp_matches(lower(campaign), 'ios|android'), 'mobile', 'web') AS ad_category
FROM scan_ad_spend
