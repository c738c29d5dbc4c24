-- Pickup revenue per vehicle based at each site; the top ten.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
rev AS (
    SELECT pickup_location_id AS location_id, CAST(sum(CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue
    FROM cur WHERE rental_status = 'Completed' GROUP BY 1
),
fleet AS (SELECT current_location_id AS location_id, count(*) AS vehicles FROM vehicles GROUP BY 1),
j AS (
    SELECT l.location_id, r.revenue, coalesce(f.vehicles, 0) AS vehicles
    FROM locations l LEFT JOIN rev r ON l.location_id = r.location_id LEFT JOIN fleet f ON l.location_id = f.location_id
),
k AS (SELECT *, CASE WHEN (vehicles) = 0 OR (vehicles) IS NULL OR (CAST(revenue * 100 AS BIGINT)) IS NULL THEN NULL ELSE sign(CAST(revenue * 100 AS BIGINT)) * sign(vehicles) * CAST((2 * abs(CAST(revenue * 100 AS BIGINT)) + abs(vehicles)) // (2 * abs(vehicles)) AS DECIMAL(18,0)) * 0.01 END AS revenue_per_vehicle FROM j),
top AS (
    SELECT row_number() OVER (ORDER BY revenue_per_vehicle DESC, location_id COLLATE C) AS rank, *
    FROM k WHERE revenue_per_vehicle IS NOT NULL
)
SELECT rank, location_id, revenue, vehicles, revenue_per_vehicle FROM top WHERE rank <= 10
