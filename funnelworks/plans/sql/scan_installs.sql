SELECT * FROM installs WHERE install_datetime >= DATE '$lookback_start'
