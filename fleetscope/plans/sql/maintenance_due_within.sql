-- Vehicles whose next service falls due within 30 days, by date or by miles at the recent pace.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
latest AS (
    SELECT vehicle_id, next_service_due_date FROM maintenance_events WHERE vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY service_date DESC, maintenance_id COLLATE C DESC) = 1
),
miles AS (
    SELECT vehicle_id, sum(miles_driven) AS m FROM cur
    WHERE rental_status = 'Completed' AND rental_start_date >= TIMESTAMP '2024-06-15 00:00:00' GROUP BY 1
),
v AS (
    SELECT v.vehicle_id, l.next_service_due_date AS next_due_date,
           v.next_maintenance_due_mileage - v.mileage AS miles_left,
           coalesce(m.m, 0) / 365.0 AS daily_miles
    FROM vehicles v LEFT JOIN latest l ON v.vehicle_id = l.vehicle_id LEFT JOIN miles m ON v.vehicle_id = m.vehicle_id
),
f AS (
    SELECT *, coalesce(next_due_date <= DATE '2025-07-15', false) AS due_by_date,
           coalesce(miles_left <= daily_miles * 30, false) AS due_by_miles
    FROM v
)
SELECT * FROM f WHERE due_by_date OR due_by_miles
