-- Summer Peak against Winter Holiday by vehicle type, as totals and per observed month.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
done AS (
    SELECT c.*, CAST(c.base_rate + c.mileage_charges + c.equipment_charges + c.fuel_charges + c.late_fees + c.damage_fees AS DECIMAL(10,2)) AS total, v.vehicle_type,
           month(c.rental_start_date) IN (6, 7, 8) AS summer, month(c.rental_start_date) IN (12, 1) AS winter
    FROM cur c LEFT JOIN vehicles v ON c.vehicle_id = v.vehicle_id
    WHERE c.rental_status = 'Completed' AND month(c.rental_start_date) IN (6, 7, 8, 12, 1)
),
months AS (
    SELECT count(DISTINCT CASE WHEN summer THEN date_trunc('month', rental_start_date) END) AS sm,
           count(DISTINCT CASE WHEN winter THEN date_trunc('month', rental_start_date) END) AS wm
    FROM done
),
g AS (
    SELECT vehicle_type, count(*) FILTER (WHERE summer) AS summer_rentals, count(*) FILTER (WHERE winter) AS winter_rentals,
           CAST(sum(CASE WHEN summer THEN total END) AS DECIMAL(20,2)) AS summer_revenue,
           CAST(sum(CASE WHEN winter THEN total END) AS DECIMAL(20,2)) AS winter_revenue
    FROM done GROUP BY vehicle_type
)
SELECT g.*, m.sm AS summer_months, m.wm AS winter_months,
       CASE WHEN m.sm = 0 THEN NULL ELSE g.summer_rentals / m.sm END AS summer_rentals_per_month,
       CASE WHEN m.wm = 0 THEN NULL ELSE g.winter_rentals / m.wm END AS winter_rentals_per_month
FROM g, months m
