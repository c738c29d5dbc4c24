-- Vehicle types ranked by completed rentals, with share.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
done AS (
    SELECT *, CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2)) AS total FROM cur WHERE rental_status = 'Completed'
),
g AS (
    SELECT v.vehicle_type, count(*) AS rentals, CAST(sum(d.total) AS DECIMAL(20,2)) AS revenue
    FROM done d LEFT JOIN vehicles v ON d.vehicle_id = v.vehicle_id GROUP BY v.vehicle_type
)
SELECT vehicle_type, rentals, revenue,
       CASE WHEN (sum(rentals) OVER ()) = 0 OR (sum(rentals) OVER ()) IS NULL THEN NULL ELSE CAST((2000 * (rentals) + (sum(rentals) OVER ())) // (2 * (sum(rentals) OVER ())) AS DECIMAL(18,0)) * 0.1 END AS share_percent,
       rank() OVER (ORDER BY rentals DESC) AS rank
FROM g
