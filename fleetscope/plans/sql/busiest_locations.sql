-- The ten pickup sites with the most completed rentals.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
done AS (
    SELECT *, CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2)) AS total FROM cur WHERE rental_status = 'Completed'
),
g AS (
    SELECT pickup_location_id AS location_id, count(*) AS rentals, CAST(sum(total) AS DECIMAL(20,2)) AS revenue,
           avg(customer_rating) AS avg_rating, count(*) FILTER (WHERE actual_return_date > rental_end_date) AS late
    FROM done GROUP BY 1
),
top AS (SELECT *, row_number() OVER (ORDER BY rentals DESC, location_id COLLATE C) AS rank FROM g)
SELECT t.rank, t.location_id, l.city, l.state, t.rentals, t.revenue, t.avg_rating,
       CASE WHEN (t.rentals) = 0 OR (t.rentals) IS NULL THEN NULL ELSE CAST((2000 * (t.late) + (t.rentals)) // (2 * (t.rentals)) AS DECIMAL(18,0)) * 0.1 END AS late_rate_percent
FROM top t LEFT JOIN locations l ON t.location_id = l.location_id
WHERE t.rank <= 10
