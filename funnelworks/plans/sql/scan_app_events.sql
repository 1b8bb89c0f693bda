SELECT * FROM app_events WHERE event_datetime >= DATE '$report_start'
