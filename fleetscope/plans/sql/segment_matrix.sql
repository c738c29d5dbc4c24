-- Customers and trailing-year revenue by value and frequency segment.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
rev AS (
    SELECT customer_id, sum(CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2))) AS revenue FROM cur
    WHERE rental_start_date >= TIMESTAMP '2024-06-15 00:00:00' GROUP BY customer_id
),
c AS (
    SELECT c.customer_id,
           CASE WHEN total_rentals = 0 THEN 'Inactive' WHEN total_rentals = 1 THEN 'One-Time'
                WHEN total_rentals <= 5 THEN 'Occasional' WHEN total_rentals <= 15 THEN 'Regular'
                ELSE 'Frequent' END AS rental_frequency_segment,
           CASE WHEN total_spent < 100 THEN 'Low Value' WHEN total_spent < 500 THEN 'Medium Value'
                WHEN total_spent < 2000 THEN 'High Value' ELSE 'Premium Value' END AS lifetime_value_segment,
           CAST(coalesce(rev.revenue, 0) AS DECIMAL(20,2)) AS revenue_12mo
    FROM customers c LEFT JOIN rev ON c.customer_id = rev.customer_id
),
g AS (
    SELECT lifetime_value_segment, rental_frequency_segment, count(*) AS customers,
           CAST(sum(revenue_12mo) AS DECIMAL(20,2)) AS revenue_12mo
    FROM c GROUP BY 1, 2
)
SELECT *, CASE WHEN (customers) = 0 OR (customers) IS NULL OR (CAST(revenue_12mo * 100 AS BIGINT)) IS NULL THEN NULL ELSE sign(CAST(revenue_12mo * 100 AS BIGINT)) * sign(customers) * CAST((2 * abs(CAST(revenue_12mo * 100 AS BIGINT)) + abs(customers)) // (2 * abs(customers)) AS DECIMAL(18,0)) * 0.01 END AS revenue_per_customer FROM g
