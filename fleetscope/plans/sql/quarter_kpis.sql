-- Quarter-to-date headline figures of completed rentals.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
done AS (
    SELECT *, CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2)) AS total FROM cur WHERE rental_status = 'Completed'
),
q AS (SELECT * FROM done WHERE rental_start_date >= TIMESTAMP '2025-04-01 00:00:00' AND rental_start_date < TIMESTAMP '2025-06-15 00:00:00')
SELECT DATE '2025-04-01' AS quarter_start, count(*) AS rentals, count(DISTINCT customer_id) AS customers,
       CAST(sum(total) AS DECIMAL(20,2)) AS revenue, avg(customer_rating) AS avg_rating,
       CASE WHEN (count(*)) = 0 OR (count(*)) IS NULL THEN NULL ELSE CAST((2000 * (count(*) FILTER (WHERE actual_return_date > rental_end_date)) + (count(*))) // (2 * (count(*))) AS DECIMAL(18,0)) * 0.1 END AS late_rate_percent,
       CASE WHEN (count(*)) = 0 OR (count(*)) IS NULL THEN NULL ELSE CAST((2000 * (count(*) FILTER (WHERE damage_fees > 0)) + (count(*))) // (2 * (count(*))) AS DECIMAL(18,0)) * 0.1 END AS damage_rate_percent
FROM q
