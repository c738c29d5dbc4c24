-- Full counts of completed rentals per month and vehicle type after every day's batch, where they differ from the day before.
WITH b AS (SELECT DISTINCT CAST(updated_date AS DATE) AS batch_date FROM rentals),
s AS (
    SELECT b.batch_date, r.* FROM b JOIN rentals r ON CAST(r.updated_date AS DATE) <= b.batch_date
    QUALIFY row_number() OVER (PARTITION BY b.batch_date, rental_id ORDER BY updated_date DESC) = 1
),
f AS (
    SELECT batch_date, CAST(date_trunc('month', rental_start_date) AS DATE) AS month, vehicle_type, count(*) AS total_rentals, count(DISTINCT customer_id) AS unique_customers,
           coalesce(sum(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees), 0) AS total_revenue
    FROM s LEFT JOIN vehicles v ON s.vehicle_id = v.vehicle_id WHERE rental_status = 'Completed' GROUP BY ALL
),
g AS (SELECT * FROM b, (SELECT DISTINCT month, vehicle_type FROM f)),
a AS (
    SELECT g.*, coalesce(total_rentals, 0) AS total_rentals, coalesce(unique_customers, 0) AS unique_customers, coalesce(total_revenue, 0) AS total_revenue
    FROM g LEFT JOIN f ON g.batch_date = f.batch_date AND g.month = f.month AND g.vehicle_type IS NOT DISTINCT FROM f.vehicle_type
),
l AS (
    SELECT *, lag(total_rentals, 1, 0) OVER w AS r, lag(unique_customers, 1, 0) OVER w AS u, lag(total_revenue, 1, 0) OVER w AS t
    FROM a WINDOW w AS (PARTITION BY month, vehicle_type ORDER BY batch_date)
)
SELECT batch_date, month, vehicle_type, total_rentals, unique_customers, total_revenue, total_revenue - t AS revenue_change
FROM l WHERE total_rentals <> r OR unique_customers <> u OR total_revenue <> t
