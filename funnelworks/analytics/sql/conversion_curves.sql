WITH ages AS (
    SELECT channel, booked_at, (coalesce(booked_at::DATE, DATE '$run_day' - 1) - date)::INTEGER AS age_days
    FROM first_bookings
),
steps AS (
    SELECT channel, age_days,
           (SELECT count(*) FROM ages o WHERE o.channel = a.channel AND o.age_days >= a.age_days) AS waiting,
           count(booked_at) AS bookers
    FROM ages a
    GROUP BY channel, age_days
)
SELECT *, 1 - product(1 - bookers / waiting) OVER (PARTITION BY channel ORDER BY age_days) AS conversion FROM steps
