-- Share of prior-year active customers who rented again in the trailing year, per segment pair.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
done AS (
    SELECT *, CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2)) AS total FROM cur WHERE rental_status = 'Completed'
),
act AS (
    SELECT customer_id,
           bool_or(rental_start_date < TIMESTAMP '2024-06-15 00:00:00') AS prior,
           bool_or(rental_start_date >= TIMESTAMP '2024-06-15 00:00:00') AS curr
    FROM done WHERE rental_start_date >= TIMESTAMP '2023-06-15 00:00:00' GROUP BY customer_id
),
c AS (
    SELECT CASE WHEN total_spent < 100 THEN 'Low Value' WHEN total_spent < 500 THEN 'Medium Value'
                WHEN total_spent < 2000 THEN 'High Value' ELSE 'Premium Value' END AS lifetime_value_segment,
           CASE WHEN total_rentals = 0 THEN 'Inactive' WHEN total_rentals = 1 THEN 'One-Time'
                WHEN total_rentals <= 5 THEN 'Occasional' WHEN total_rentals <= 15 THEN 'Regular'
                ELSE 'Frequent' END AS rental_frequency_segment,
           coalesce(a.prior, false) AS prior, coalesce(a.curr, false) AS curr
    FROM customers cu LEFT JOIN act a ON cu.customer_id = a.customer_id
),
g AS (
    SELECT lifetime_value_segment, rental_frequency_segment,
           count(*) FILTER (WHERE prior) AS prior_customers, count(*) FILTER (WHERE prior AND curr) AS retained
    FROM c GROUP BY 1, 2
)
SELECT *, CASE WHEN (prior_customers) = 0 OR (prior_customers) IS NULL THEN NULL ELSE CAST((2000 * (retained) + (prior_customers)) // (2 * (prior_customers)) AS DECIMAL(18,0)) * 0.1 END AS retention_percent FROM g
