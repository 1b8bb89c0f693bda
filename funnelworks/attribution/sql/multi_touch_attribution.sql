WITH pairs AS (
    SELECT id, source,
           count(*) OVER (PARTITION BY id) AS n,
           row_number() OVER (PARTITION BY id ORDER BY number) AS place,
           pow(0.5, epoch(max(install_datetime) OVER (PARTITION BY id) - install_datetime) / 604800) AS weight
    FROM app_orders
    JOIN install_sequence USING (appmetrica_device_id)
    WHERE install_datetime <= booked_at
)
SELECT source, count(*) AS touches,
       sum(1 / n) AS linear_credit,
       sum(CASE WHEN n <= 2 THEN 1 / n WHEN place IN (1, n) THEN 0.4 ELSE 0.2::DOUBLE / (n - 2) END) AS position_credit,
       sum(decay_share) AS decay_credit
FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY id) AS decay_share FROM pairs)
GROUP BY source
