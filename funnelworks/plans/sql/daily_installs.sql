SELECT date, source, ad_category, count(install_timestamp) AS installs
FROM load_installs
WHERE date >= DATE '$report_start'
GROUP BY ALL
