SELECT r.* REPLACE (coalesce(l.label, r.source) AS source)
FROM funnel_rollup r
LEFT JOIN source_labels l ON l.source = r.source
