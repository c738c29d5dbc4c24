-- Mean vehicle utilization by current site; the ten highest.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
a AS (
    SELECT vehicle_id, sum(date_diff('day', CAST(rental_start_date AS DATE), CAST(actual_return_date AS DATE))) AS days
    FROM cur WHERE rental_status = 'Completed' AND rental_start_date >= TIMESTAMP '2024-06-15 00:00:00'
    GROUP BY vehicle_id
),
u AS (
    SELECT v.current_location_id AS location_id,
           sign(coalesce(a.days, 0)) * CAST((2000 * abs(coalesce(a.days, 0)) + 365) // 730 AS DECIMAL(18,0)) * 0.1 AS util
    FROM vehicles v LEFT JOIN a ON v.vehicle_id = a.vehicle_id WHERE v.current_location_id IS NOT NULL
),
g AS (SELECT location_id, count(*) AS vehicles, avg(util) AS avg_utilization_percent FROM u GROUP BY 1),
top AS (SELECT row_number() OVER (ORDER BY avg_utilization_percent DESC, location_id COLLATE C) AS rank, * FROM g)
SELECT t.rank, t.location_id, l.city, l.state, t.vehicles, t.avg_utilization_percent
FROM top t LEFT JOIN locations l ON t.location_id = l.location_id WHERE t.rank <= 10
