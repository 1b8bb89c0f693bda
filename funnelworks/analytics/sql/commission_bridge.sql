WITH periods AS (
    SELECT source, ad_category,
           coalesce(sum(COLUMNS('^clicks|orders|comission')) FILTER (date < DATE '$run_day' - 28), 0) AS "old_\0",
           coalesce(sum(COLUMNS('^clicks|orders|comission')) FILTER (date >= DATE '$run_day' - 28), 0) AS "new_\0"
    FROM exact_funnel_report
    WHERE date >= DATE '$run_day' - 56
    GROUP BY source, ad_category
),
factors AS (
    SELECT *, 0 NOT IN (old_clicks, new_clicks, old_orders, new_orders) AS splits,
           old_orders / old_clicks AS old_rate, new_orders / new_clicks AS new_rate,
           old_comission::DOUBLE / old_orders AS old_value, new_comission::DOUBLE / new_orders AS new_value
    FROM periods
)
SELECT source, ad_category, COLUMNS('comission')::DECIMAL(28, 8),
       if(splits, (new_clicks - old_clicks) * old_rate * old_value, 0) AS traffic_effect,
       if(splits, new_clicks * (new_rate - old_rate) * old_value, 0) AS conversion_effect,
       if(splits, new_orders * (new_value - old_value), 0) AS value_effect,
       if(splits, 0, (new_comission - old_comission)::DOUBLE) AS other_effect
FROM factors
WHERE old_comission != 0 OR new_comission != 0
