-- Monthly late returns and damage incidents of completed rentals.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
done AS (
    SELECT *, CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2)) AS total FROM cur WHERE rental_status = 'Completed'
),
m AS (
    SELECT CAST(date_trunc('month', rental_start_date) AS DATE) AS month, count(*) AS rentals,
           count(*) FILTER (WHERE actual_return_date > rental_end_date) AS late_returns,
           count(*) FILTER (WHERE damage_fees > 0) AS damage_incidents
    FROM done GROUP BY 1
)
SELECT month, rentals, late_returns, damage_incidents,
       CASE WHEN (rentals) = 0 OR (rentals) IS NULL THEN NULL ELSE CAST((2000 * (late_returns) + (rentals)) // (2 * (rentals)) AS DECIMAL(18,0)) * 0.1 END AS late_rate_percent,
       CASE WHEN (rentals) = 0 OR (rentals) IS NULL THEN NULL ELSE CAST((2000 * (damage_incidents) + (rentals)) // (2 * (rentals)) AS DECIMAL(18,0)) * 0.1 END AS damage_rate_percent
FROM m
