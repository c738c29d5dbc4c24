-- Completed rentals, mean rating and low-rating share for late and on-time returns.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
done AS (
    SELECT *, CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2)) AS total FROM cur WHERE rental_status = 'Completed'
),
g AS (
    SELECT coalesce(actual_return_date > rental_end_date, false) AS is_late_return, count(*) AS rentals,
           count(customer_rating) AS rated, avg(customer_rating) AS avg_rating,
           count(*) FILTER (WHERE customer_rating <= 2) AS low
    FROM done GROUP BY 1
)
SELECT is_late_return, rentals, rated, avg_rating, CASE WHEN (rated) = 0 OR (rated) IS NULL THEN NULL ELSE CAST((2000 * (low) + (rated)) // (2 * (rated)) AS DECIMAL(18,0)) * 0.1 END AS low_rating_percent FROM g
