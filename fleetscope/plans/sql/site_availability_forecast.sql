-- Vehicles per site, type and day from 2025-06-15 on: those on hand, plus arrivals, minus departures so far.
WITH c AS (
    SELECT r.*, lower(trim(rental_status)) AS status FROM rentals r
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
o AS (SELECT c.*, v.vehicle_type FROM c JOIN vehicles v ON c.vehicle_id = v.vehicle_id WHERE status IN ('reserved', 'active') AND v.vehicle_type IS NOT NULL),
m AS (
    SELECT pickup_location_id AS location_id, vehicle_type, greatest(CAST(rental_start_date AS DATE), DATE '2025-06-15') AS date, 1 AS departures, 0 AS arrivals
    FROM o WHERE status = 'reserved'
    UNION ALL
    SELECT coalesce(dropoff_location_id, pickup_location_id), vehicle_type, greatest(CAST(rental_end_date AS DATE), DATE '2025-06-15'), 0, 1 FROM o
),
k AS (SELECT * FROM m WHERE location_id IS NOT NULL AND date < DATE '2025-06-15' + INTERVAL 60 DAY),
h AS (
    SELECT current_location_id AS location_id, vehicle_type, count(*) AS on_hand FROM vehicles
    WHERE vehicle_status = 'Available' AND current_location_id IS NOT NULL AND vehicle_type IS NOT NULL
      AND vehicle_id NOT IN (SELECT vehicle_id FROM c WHERE status = 'active')
    GROUP BY ALL
),
p AS (SELECT location_id, vehicle_type FROM k UNION SELECT location_id, vehicle_type FROM h),
g AS (SELECT p.*, CAST(DATE '2025-06-15' + to_days(CAST(i AS INTEGER)) AS DATE) AS date FROM p, range(60) t(i)),
s AS (
    SELECT g.location_id, g.vehicle_type, g.date, coalesce(sum(departures), 0) AS departures, coalesce(sum(arrivals), 0) AS arrivals
    FROM g LEFT JOIN k USING (location_id, vehicle_type, date) GROUP BY ALL
)
SELECT s.*, coalesce(h.on_hand, 0) + sum(arrivals - departures) OVER (PARTITION BY s.location_id, s.vehicle_type ORDER BY date) AS expected_vehicles
FROM s LEFT JOIN h USING (location_id, vehicle_type)
