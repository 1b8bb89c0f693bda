SELECT appmetrica_device_id, install_timestamp, install_datetime, tracker_name, source, ad_category,
       count(install_timestamp) AS installs
FROM load_installs
GROUP BY ALL
