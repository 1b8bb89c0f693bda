SELECT * FROM scan_app_events WHERE event_name IN $booking_event
