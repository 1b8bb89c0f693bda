WITH booked AS (
    SELECT DISTINCT appmetrica_device_id AS device, sphere
    FROM app_orders
    WHERE device IS NOT NULL AND sphere IN (SELECT sphere FROM venue_spheres)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY sphere) AS customers FROM booked)
SELECT a.sphere, b.sphere AS other_sphere, a.customers, count(*) AS shared,
       count(*) / a.customers AS confidence,
       confidence / (b.customers / (SELECT count(DISTINCT device) FROM booked)) AS lift
FROM sized a
JOIN sized b ON a.device = b.device AND a.sphere <> b.sphere
GROUP BY a.sphere, b.sphere, a.customers, b.customers
