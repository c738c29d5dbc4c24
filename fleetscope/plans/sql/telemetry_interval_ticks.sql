-- Half-hourly ticks of active and recently returned rentals.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
q AS (
    SELECT * FROM cur
    WHERE rental_status = 'Active'
       OR (rental_status = 'Completed' AND actual_return_date >= TIMESTAMP '2025-05-16 00:00:00')
),
t AS (
    SELECT rental_id, vehicle_id, actual_return_date, CAST(s AS INTEGER) AS seq,
           rental_start_date + s * INTERVAL 30 MINUTE AS tick
    FROM q, range(0, 50) r(s)
)
SELECT rental_id, seq, tick, vehicle_id FROM t
WHERE tick <= coalesce(actual_return_date, TIMESTAMP '2025-06-15 00:00:00')
