-- Utilization of the ten costliest vehicles to maintain beside the fleet mean.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
s AS (
    SELECT DISTINCT maintenance_id, vehicle_id, service_date, parts_cost, labor_cost
    FROM maintenance_events WHERE service_date >= DATE '2024-06-15'
),
c AS (
    SELECT v.vehicle_id, CAST(coalesce(sum(s.parts_cost + s.labor_cost), 0) AS DECIMAL(20,2)) AS cost_12mo
    FROM vehicles v LEFT JOIN s ON v.vehicle_id = s.vehicle_id GROUP BY v.vehicle_id
),
a AS (
    SELECT vehicle_id, sum(date_diff('day', CAST(rental_start_date AS DATE), CAST(actual_return_date AS DATE))) AS days
    FROM cur WHERE rental_status = 'Completed' AND rental_start_date >= TIMESTAMP '2024-06-15 00:00:00' GROUP BY 1
),
u AS (
    SELECT v.vehicle_id,
           sign(coalesce(a.days, 0)) * CAST((2000 * abs(coalesce(a.days, 0)) + 365) // 730 AS DECIMAL(18,0)) * 0.1 AS util
    FROM vehicles v LEFT JOIN a ON v.vehicle_id = a.vehicle_id
),
top AS (SELECT * FROM (SELECT row_number() OVER (ORDER BY cost_12mo DESC, vehicle_id COLLATE C) AS rank, * FROM c) WHERE rank <= 10)
SELECT t.rank, t.vehicle_id, t.cost_12mo, u.util AS utilization_rate_percent, (SELECT avg(util) FROM u) AS fleet_avg_utilization
FROM top t LEFT JOIN u ON t.vehicle_id = u.vehicle_id
