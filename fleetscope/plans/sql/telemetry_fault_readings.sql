-- Suspect readings: impossible speed, odometer going back, reading after the return, late arrival.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
t AS (SELECT DISTINCT * FROM vehicle_telemetry),
w AS (
    SELECT t.*, max(odometer_reading) OVER (PARTITION BY vehicle_id ORDER BY timestamp, telemetry_id COLLATE C
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM t
),
f AS (
    SELECT w.telemetry_id, w.vehicle_id,
           coalesce(w.speed_mph >= 200, false) AS speed_fault,
           coalesce(w.odometer_reading < w.prev_max, false) AS odometer_backwards,
           coalesce(w.timestamp > c.actual_return_date, false) AS after_return,
           coalesce(w.created_date > w.timestamp + INTERVAL 1 HOUR, false) AS late_arrival
    FROM w LEFT JOIN cur c ON w.rental_id = c.rental_id
)
SELECT telemetry_id, 'speed_fault' AS fault, vehicle_id FROM f WHERE speed_fault
UNION ALL SELECT telemetry_id, 'odometer_backwards', vehicle_id FROM f WHERE odometer_backwards
UNION ALL SELECT telemetry_id, 'after_return', vehicle_id FROM f WHERE after_return
UNION ALL SELECT telemetry_id, 'late_arrival', vehicle_id FROM f WHERE late_arrival
