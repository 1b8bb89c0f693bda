SELECT * FROM tracker_clicks WHERE click_datetime >= DATE '$report_start'
