SELECT * EXCLUDE (closed, closed_total, cancel_total, total, comission), closed,
       round(COLUMNS('total|comission'))::BIGINT
FROM funnel_rollup
