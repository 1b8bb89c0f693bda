WITH members AS (
    SELECT *, date_trunc('month', date)::DATE AS cohort_month
    FROM first_touch_installs
    WHERE ad_category = 'mobile' AND source IS NOT NULL
      AND cohort_month >= DATE '$report_start' AND cohort_month < DATE '$run_day'
),
ages AS (
    SELECT cohort_month, source,
           unnest(generate_series(0, date_diff('month', cohort_month, DATE '$run_day' - 1)))::INTEGER AS age_months,
           count(*) AS devices
    FROM members
    GROUP BY cohort_month, source
),
balances AS (
    SELECT *,
           (SELECT coalesce(sum(s.cost), 0)
            FROM daily_ad_spend s
            WHERE s.source = a.source AND s.ad_category = 'mobile' AND date_trunc('month', s.date) = a.cohort_month
           )::DECIMAL(28, 4) AS cost,
           (SELECT coalesce(sum(c.comission), 0)
            FROM members m
            JOIN app_orders o USING (appmetrica_device_id)
            JOIN crm_current_state c USING (id)
            WHERE m.source = a.source AND m.cohort_month = a.cohort_month
              AND o.booked_at >= m.install_datetime AND o.booked_at < a.cohort_month + to_months(a.age_months + 1)
           )::DECIMAL(28, 8) AS comission
    FROM ages a
)
SELECT *, if(cost > 0, comission >= cost, NULL) AS paid_back FROM balances
