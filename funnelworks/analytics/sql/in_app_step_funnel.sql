WITH moments AS (
    SELECT appmetrica_device_id, date,
           min(event_datetime) FILTER (event_name = 'venue_view') AS viewed_at,
           list(event_datetime) FILTER (event_name = 'slot_select') AS slots,
           list(event_datetime) FILTER (event_name = 'checkout_start') AS checkouts,
           list(event_datetime) FILTER (event_name IN $booking_event) AS bookings
    FROM load_app_events
    WHERE appmetrica_device_id IS NOT NULL
    GROUP BY ALL
),
second_step AS (SELECT *, list_min([t FOR t IN slots IF t >= viewed_at]) AS slot_at FROM moments),
third_step AS (SELECT *, list_min([t FOR t IN checkouts IF t >= slot_at]) AS checkout_at FROM second_step),
fourth_step AS (SELECT *, list_min([t FOR t IN bookings IF t >= checkout_at]) AS booked_at FROM third_step)
SELECT s.date, source, count(*) AS viewed, count(slot_at) AS chose_slot, count(checkout_at) AS checked_out,
       count(booked_at) AS booked
FROM fourth_step s
LEFT JOIN first_touch_installs USING (appmetrica_device_id)
WHERE viewed_at IS NOT NULL
GROUP BY ALL
