-- Mean rating and rated rentals per month over the trailing year.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
done AS (
    SELECT *, CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2)) AS total FROM cur WHERE rental_status = 'Completed'
)
SELECT CAST(date_trunc('month', rental_start_date) AS DATE) AS month, count(*) AS rentals,
       count(customer_rating) AS rated, avg(customer_rating) AS avg_rating
FROM done WHERE rental_start_date >= TIMESTAMP '2024-06-15 00:00:00'
GROUP BY 1
