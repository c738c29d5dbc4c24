-- Bookings held for the next four weeks per vehicle type, beside those held for last year's weeks a year earlier.
WITH cur AS (
    SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
weeks AS (
    SELECT DISTINCT w, vehicle_type, TIMESTAMP '2025-06-15 00:00:00' + to_days(7 * w::INT) AS begins
    FROM range(4) r(w), vehicles WHERE vehicle_type IS NOT NULL
),
points AS (SELECT * FROM (VALUES (0, TIMESTAMP '2025-06-15 00:00:00'), (364, TIMESTAMP '2024-06-16 00:00:00')) p(back, at_time)),
cancelled AS (
    SELECT rental_id, back FROM rentals JOIN points ON updated_date <= at_time
    GROUP BY rental_id, back HAVING lower(trim(max_by(rental_status, updated_date))) = 'cancelled'
),
counted AS (
    SELECT w, weeks.vehicle_type, p.back,
           count(*) FILTER (WHERE c.created_date <= p.at_time AND x.rental_id IS NULL) AS booked,
           count(*) FILTER (WHERE lower(trim(c.rental_status)) = 'completed') AS completed
    FROM weeks CROSS JOIN points p
    JOIN cur c ON c.rental_start_date >= begins - to_days(p.back) AND c.rental_start_date < begins - to_days(p.back) + INTERVAL 7 DAY
    JOIN vehicles v ON v.vehicle_id = c.vehicle_id AND v.vehicle_type = weeks.vehicle_type
    LEFT JOIN cancelled x ON x.rental_id = c.rental_id AND x.back = p.back
    GROUP BY ALL
),
paired AS (
    SELECT CAST(begins AS DATE) AS week_start, k.vehicle_type, coalesce(n.booked, 0) AS booked_now,
           coalesce(l.booked, 0) AS booked_last_year, coalesce(l.completed, 0) AS completed_last_year
    FROM weeks k
    LEFT JOIN counted n ON n.w = k.w AND n.vehicle_type = k.vehicle_type AND n.back = 0
    LEFT JOIN counted l ON l.w = k.w AND l.vehicle_type = k.vehicle_type AND l.back = 364
)
SELECT *, CASE WHEN booked_last_year > 0 THEN
              CAST((20 * booked_now * completed_last_year + booked_last_year) // (2 * booked_last_year) AS DECIMAL(20,1)) / 10 END AS expected_rentals
FROM paired
