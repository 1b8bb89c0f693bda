WITH counts AS (
    SELECT date, source, ad_category, cost, (abs(cost) * 10000)::HUGEINT AS units,
           coalesce(sphere, 'Не определена') AS sphere, count(id) AS orders
    FROM daily_ad_spend
    LEFT JOIN credited_orders USING (date, source, ad_category)
    WHERE cost IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT *,
           coalesce(units * orders // nullif(sum(orders) OVER spend, 0), units) AS share,
           units * orders % nullif(sum(orders) OVER spend, 0) AS remainder
    FROM counts
    WINDOW spend AS (PARTITION BY date, source, ad_category)
),
topped_up AS (
    SELECT *,
           row_number() OVER (spend ORDER BY remainder DESC, sphere) <= units - sum(share) OVER spend AS gets_one
    FROM shares
    WINDOW spend AS (PARTITION BY date, source, ad_category)
)
SELECT date, source, ad_category, sphere, orders,
       ((sign(cost) * (share + gets_one::INTEGER))::DECIMAL(28, 0) * 0.0001)::DECIMAL(28, 4) AS cost
FROM topped_up
