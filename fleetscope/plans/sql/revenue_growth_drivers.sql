-- Quarter-to-date revenue against the same dates a year earlier, by type, pickup state and month.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
r AS (
    SELECT c.rental_start_date >= TIMESTAMP '2025-04-01 00:00:00' AS cur_window,
           CAST(c.base_rate + c.mileage_charges + c.equipment_charges + c.fuel_charges + c.late_fees + c.damage_fees AS DECIMAL(10,2)) AS total,
           v.vehicle_type, l.state AS pickup_state, CAST(month(c.rental_start_date) AS VARCHAR) AS m
    FROM cur c
    LEFT JOIN vehicles v ON c.vehicle_id = v.vehicle_id
    LEFT JOIN locations l ON c.pickup_location_id = l.location_id
    WHERE c.rental_status = 'Completed'
      AND ((c.rental_start_date >= TIMESTAMP '2025-04-01 00:00:00' AND c.rental_start_date < TIMESTAMP '2025-06-15 00:00:00')
        OR (c.rental_start_date >= TIMESTAMP '2024-04-01 00:00:00' AND c.rental_start_date < TIMESTAMP '2024-06-15 00:00:00'))
),
l AS (
    SELECT 'vehicle_type' AS dimension, vehicle_type AS value, cur_window, total FROM r
    UNION ALL SELECT 'pickup_state', pickup_state, cur_window, total FROM r
    UNION ALL SELECT 'month', m, cur_window, total FROM r
),
g AS (
    SELECT dimension, value, CAST(sum(CASE WHEN cur_window THEN total END) AS DECIMAL(20,2)) AS current_revenue,
           CAST(sum(CASE WHEN NOT cur_window THEN total END) AS DECIMAL(20,2)) AS prior_revenue
    FROM l GROUP BY 1, 2
),
c AS (SELECT *, CAST(coalesce(current_revenue, 0) - coalesce(prior_revenue, 0) AS DECIMAL(20,2)) AS change FROM g)
SELECT *, CASE WHEN prior_revenue = 0 OR prior_revenue IS NULL THEN NULL
               ELSE sign(change) * CAST((2000 * abs(CAST(change * 100 AS BIGINT)) + CAST(prior_revenue * 100 AS BIGINT))
                    // (2 * CAST(prior_revenue * 100 AS BIGINT)) AS DECIMAL(18,0)) * 0.1 END AS change_percent
FROM c
