-- Completed rentals and revenue per month with the change from the previous calendar month.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
done AS (
    SELECT *, CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2)) AS total FROM cur WHERE rental_status = 'Completed'
),
m AS (
    SELECT CAST(date_trunc('month', rental_start_date) AS DATE) AS month, count(*) AS rentals,
           CAST(sum(total) AS DECIMAL(20,2)) AS revenue
    FROM done GROUP BY 1
)
SELECT m.month, m.rentals, m.revenue,
       p.rentals AS prev_month_rentals, p.revenue AS prev_month_revenue,
       m.rentals - p.rentals AS rentals_change,
       CAST(m.revenue - p.revenue AS DECIMAL(20,2)) AS revenue_change
FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 1 MONTH
