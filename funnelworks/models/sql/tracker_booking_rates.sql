WITH links AS (
    SELECT tracker_name, channel, count(*) AS devices, count(booked_at) AS bookers,
           sum(count(booked_at)) OVER (PARTITION BY channel) / sum(count(*)) OVER (PARTITION BY channel) AS p
    FROM first_bookings
    GROUP BY tracker_name, channel
),
spread AS (
    SELECT channel,
           least(1, greatest(0,
               (sum(devices * (bookers / devices - p) ** 2 / nullif(p * (1 - p), 0)) - (count(*) - 1))
               / nullif(sum(devices) - sum(devices * devices) / sum(devices) - (count(*) - 1), 0)
           )) AS rho
    FROM links
    GROUP BY channel
)
SELECT tracker_name, channel, devices, bookers, p AS channel_rate,
       (rho * bookers + (1 - rho) * p) / (rho * devices + 1 - rho) AS estimated_rate
FROM links
JOIN spread USING (channel)
