SELECT * FROM funnel_report
