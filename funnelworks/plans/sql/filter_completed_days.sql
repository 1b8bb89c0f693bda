SELECT * FROM funnel_rollup WHERE date < DATE '$run_day'
