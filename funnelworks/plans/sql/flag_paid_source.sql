SELECT *, if(source IN $paid_sources, 'Реклама', 'Не реклама') AS ad_no_ad
FROM allocate_fanout_measures
