-- Repeat customers whose latest completed rental started over 180 days ago, with risk flags.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
done AS (
    SELECT *, CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2)) AS total FROM cur WHERE rental_status = 'Completed'
),
per AS (SELECT customer_id, count(*) AS rentals, max(rental_start_date) AS last_start FROM done GROUP BY customer_id),
risk AS (
    SELECT customer_id, count(*) FILTER (WHERE late_fees > 0) > 0 AS late, count(*) FILTER (WHERE damage_fees > 0) > 0 AS dmg
    FROM cur WHERE rental_start_date >= TIMESTAMP '2024-06-15 00:00:00' GROUP BY customer_id
)
SELECT p.customer_id, p.rentals, p.last_start,
       date_diff('day', CAST(p.last_start AS DATE), DATE '2025-06-15') AS days_since,
       coalesce(r.late, false) AS has_late_returns, coalesce(r.dmg, false) AS has_damage_incidents
FROM per p JOIN customers c ON p.customer_id = c.customer_id
LEFT JOIN risk r ON p.customer_id = r.customer_id
WHERE p.rentals >= 2 AND date_diff('day', CAST(p.last_start AS DATE), DATE '2025-06-15') > 180
