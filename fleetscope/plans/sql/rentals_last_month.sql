-- Completed rentals that started in the calendar month before the snapshot.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
done AS (
    SELECT *, CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2)) AS total FROM cur WHERE rental_status = 'Completed'
)
SELECT DATE '2025-05-01' AS month_start, count(*) AS rentals, CAST(sum(total) AS DECIMAL(20,2)) AS revenue
FROM done
WHERE rental_start_date >= TIMESTAMP '2025-05-01 00:00:00' AND rental_start_date < TIMESTAMP '2025-06-01 00:00:00'
