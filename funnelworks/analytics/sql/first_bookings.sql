-- Each device acquired in the period, with its first valid booking since the install.
SELECT i.appmetrica_device_id, i.date, i.tracker_name,
       if(i.source IN (SELECT source FROM source_rules WHERE rule_set = 'install'), i.source, 'other') AS channel,
       (
           SELECT min(event_datetime) FROM booking_events b
           WHERE is_valid AND b.appmetrica_device_id = i.appmetrica_device_id
             AND event_datetime >= i.install_datetime AND b.date < DATE '$run_day'
       ) AS booked_at
FROM first_touch_installs i
WHERE i.date >= DATE '$report_start' AND i.date < DATE '$run_day'
