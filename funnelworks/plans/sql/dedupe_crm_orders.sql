SELECT DISTINCT ON (id, keydate, status) * EXCLUDE (sourcetype, basesphere)
FROM crm_status_measures
ORDER BY sourcetype, basesphere, comission
