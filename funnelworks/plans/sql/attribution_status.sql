SELECT * EXCLUDE (number),
       CASE WHEN number IS NULL THEN 'not_match'
            WHEN event_timestamp IS NULL OR install_timestamp IS NULL THEN 'none'
            WHEN event_timestamp >= install_timestamp THEN 'first'
            ELSE 'date incorrect' END AS first_t
FROM attribute_events
