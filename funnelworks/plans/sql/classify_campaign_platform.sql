SELECT campaign, ad_category, count(*) AS row_count FROM load_ad_spend GROUP BY ALL
