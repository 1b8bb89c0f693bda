SELECT appmetrica_device_id,
       row_number() OVER (
           PARTITION BY appmetrica_device_id ORDER BY install_timestamp, install_datetime, tracker_name
       ) AS number,
       * EXCLUDE (appmetrica_device_id)
FROM collapse_installs
