-- Completed-rental revenue per mile driven by vehicle type.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
done AS (
    SELECT *, CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2)) AS total FROM cur WHERE rental_status = 'Completed'
),
g AS (
    SELECT v.vehicle_type, CAST(sum(d.total) AS DECIMAL(20,2)) AS revenue, sum(d.miles_driven) AS miles
    FROM done d LEFT JOIN vehicles v ON d.vehicle_id = v.vehicle_id GROUP BY v.vehicle_type
)
SELECT vehicle_type, revenue, miles, CASE WHEN (miles) = 0 OR (miles) IS NULL OR (CAST(revenue * 100 AS BIGINT)) IS NULL THEN NULL ELSE sign(CAST(revenue * 100 AS BIGINT)) * sign(miles) * CAST((2 * abs(CAST(revenue * 100 AS BIGINT)) + abs(miles)) // (2 * abs(miles)) AS DECIMAL(18,0)) * 0.01 END AS revenue_per_mile FROM g
