-- Tenure and segments from the stored lifetime counters.
SELECT customer_id,
       2025 - year(customer_since) AS years_as_customer,
       CASE WHEN (total_rentals) = 0 OR (total_rentals) IS NULL OR (CAST(total_spent * 100 AS BIGINT)) IS NULL THEN NULL ELSE sign(CAST(total_spent * 100 AS BIGINT)) * sign(total_rentals) * CAST((2 * abs(CAST(total_spent * 100 AS BIGINT)) + abs(total_rentals)) // (2 * abs(total_rentals)) AS DECIMAL(18,0)) * 0.01 END AS avg_revenue_per_rental,
       CASE WHEN total_rentals = 0 THEN 'Inactive' WHEN total_rentals = 1 THEN 'One-Time'
            WHEN total_rentals <= 5 THEN 'Occasional' WHEN total_rentals <= 15 THEN 'Regular'
            ELSE 'Frequent' END AS rental_frequency_segment,
       CASE WHEN total_spent < 100 THEN 'Low Value' WHEN total_spent < 500 THEN 'Medium Value'
            WHEN total_spent < 2000 THEN 'High Value' ELSE 'Premium Value' END AS lifetime_value_segment
FROM customers
