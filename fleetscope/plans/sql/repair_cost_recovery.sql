-- Rentals with a repair or a damage fee: the repairs of the vehicle until its next rental, and what the fee left open.
WITH cur AS (
    SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
out AS (SELECT * FROM cur WHERE lower(trim(rental_status)) IN ('active', 'completed')),
repair AS (
    SELECT DISTINCT maintenance_id, vehicle_id, service_date, parts_cost, labor_cost FROM maintenance_events WHERE maintenance_type = 'Repair'
),
blamed AS (
    SELECT r.maintenance_id, r.parts_cost + r.labor_cost AS cost, o.rental_id
    FROM repair r JOIN out o ON o.vehicle_id = r.vehicle_id AND CAST(o.rental_start_date AS DATE) <= r.service_date
    QUALIFY row_number() OVER (PARTITION BY r.maintenance_id ORDER BY o.rental_start_date DESC, o.rental_id DESC) = 1
),
total AS (SELECT rental_id, count(*) AS repairs, sum(cost) AS cost FROM blamed GROUP BY rental_id)
SELECT o.rental_id, o.vehicle_id, o.customer_id, o.damage_fees, coalesce(t.repairs, 0) AS repairs,
       CAST(coalesce(t.cost, 0) AS DECIMAL(20,2)) AS repair_cost,
       CAST(coalesce(t.cost, 0) - o.damage_fees AS DECIMAL(20,2)) AS unrecovered_cost
FROM out o LEFT JOIN total t ON t.rental_id = o.rental_id
WHERE t.repairs > 0 OR o.damage_fees > 0
