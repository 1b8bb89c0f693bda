SELECT tracker_name, source, count(*) AS row_count FROM load_installs GROUP BY ALL
