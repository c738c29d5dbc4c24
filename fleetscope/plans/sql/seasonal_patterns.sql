-- Completed rentals, revenue, mean miles and hours by season.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
done AS (
    SELECT *, CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2)) AS total FROM cur WHERE rental_status = 'Completed'
)
SELECT CASE WHEN month(rental_start_date) IN (6, 7, 8) THEN 'Summer Peak'
            WHEN month(rental_start_date) IN (5, 9) THEN 'Shoulder Season'
            WHEN month(rental_start_date) IN (12, 1) THEN 'Winter Holiday'
            ELSE 'Regular Season' END AS seasonal_period,
       count(*) AS rentals, CAST(sum(total) AS DECIMAL(20,2)) AS revenue,
       avg(miles_driven) AS avg_miles,
       avg(date_diff('hour', rental_start_date, actual_return_date)) AS avg_hours
FROM done GROUP BY 1
