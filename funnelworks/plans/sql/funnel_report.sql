SELECT r.* REPLACE (coalesce(l.label, r.source) AS source)
FROM cast_report_integers r
LEFT JOIN source_labels l ON l.source = r.source
WHERE date < DATE '$run_day'
