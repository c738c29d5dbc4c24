-- Vehicles needed per site and type for summer by share of summer pickups, minus those based there now.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
p AS (
    SELECT c.pickup_location_id AS location_id, v.vehicle_type, count(*) AS summer_pickups
    FROM cur c JOIN vehicles v ON c.vehicle_id = v.vehicle_id
    WHERE c.rental_status = 'Completed' AND month(c.rental_start_date) IN (6, 7, 8)
      AND v.vehicle_type IS NOT NULL AND c.pickup_location_id IS NOT NULL
    GROUP BY 1, 2
),
b AS (
    SELECT current_location_id AS location_id, vehicle_type, count(*) AS current_vehicles FROM vehicles
    WHERE vehicle_type IS NOT NULL AND current_location_id IS NOT NULL GROUP BY 1, 2
),
f AS (SELECT vehicle_type, count(*) AS fleet FROM vehicles WHERE vehicle_type IS NOT NULL GROUP BY 1),
j AS (
    SELECT coalesce(p.location_id, b.location_id) AS location_id, coalesce(p.vehicle_type, b.vehicle_type) AS vehicle_type,
           coalesce(p.summer_pickups, 0) AS summer_pickups, coalesce(b.current_vehicles, 0) AS current_vehicles
    FROM p FULL OUTER JOIN b ON p.location_id = b.location_id AND p.vehicle_type = b.vehicle_type
),
s AS (
    SELECT j.*, coalesce(CAST(summer_pickups AS DOUBLE) / nullif(sum(summer_pickups) OVER (PARTITION BY j.vehicle_type), 0), 0.0) AS summer_share,
           coalesce(f.fleet, 0) AS fleet
    FROM j LEFT JOIN f ON j.vehicle_type = f.vehicle_type
)
SELECT location_id, vehicle_type, summer_pickups, summer_share, summer_share * fleet AS target_vehicles, current_vehicles,
       summer_share * fleet - current_vehicles AS gap
FROM s
