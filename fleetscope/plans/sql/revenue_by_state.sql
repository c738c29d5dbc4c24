-- Completed-rental count, revenue and mean total by pickup state.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
done AS (
    SELECT *, CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2)) AS total FROM cur WHERE rental_status = 'Completed'
)
SELECT l.state AS pickup_state,
       count(*) AS rentals,
       CAST(sum(d.total) AS DECIMAL(20,2)) AS revenue,
       sum(d.total) / count(d.total) AS avg_revenue
FROM done d LEFT JOIN locations l ON d.pickup_location_id = l.location_id
GROUP BY l.state
