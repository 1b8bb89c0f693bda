WITH active AS (
    SELECT date, source, ad_category, true AS is_active FROM union_traffic
    UNION SELECT date, source, ad_category, true FROM daily_installs
),
totals AS (
    SELECT source, ad_category, count(*) AS days, count(*) - count(is_active) AS unmatched_days,
           coalesce(sum(cost), 0)::DECIMAL(28, 4) AS cost,
           coalesce(sum(cost) FILTER (is_active IS NULL), 0)::DECIMAL(28, 4) AS unmatched_cost
    FROM daily_ad_spend
    LEFT JOIN active USING (date, source, ad_category)
    WHERE date >= DATE '$report_start' AND date < DATE '$run_day'
    GROUP BY source, ad_category
)
SELECT t.*, (
    SELECT min(l.source)
    FROM source_labels l, unnest([l.source, l.label]) s(spelling)
    WHERE regexp_replace(lower(spelling), '\PL', '', 'g') = regexp_replace(lower(t.source), '\PL', '', 'g')
) AS likely_source
FROM totals t
WHERE unmatched_days > 0
