-- Mean trailing-year utilization by vehicle type, idle vehicles included.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
a AS (
    SELECT vehicle_id, count(*) AS n, sum(CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2))) AS revenue, sum(miles_driven) AS miles,
           avg(date_diff('hour', rental_start_date, actual_return_date)) AS hours,
           avg(customer_rating) AS rating,
           sum(date_diff('day', CAST(rental_start_date AS DATE), CAST(actual_return_date AS DATE))) AS days
    FROM cur WHERE rental_status = 'Completed' AND rental_start_date >= TIMESTAMP '2024-06-15 00:00:00'
    GROUP BY vehicle_id
),
u AS (
    SELECT v.vehicle_type,
           CAST((2000 * coalesce(a.days, 0) + 365) // 730 AS DECIMAL(18,0)) * 0.1 AS util,
           coalesce(a.n, 0) AS n
    FROM vehicles v LEFT JOIN a ON v.vehicle_id = a.vehicle_id
)
SELECT vehicle_type, count(*) AS vehicles, avg(util) AS avg_utilization_percent,
       count(*) FILTER (WHERE n = 0) AS idle_vehicles
FROM u GROUP BY vehicle_type
