-- What each day's batch of services, equipment lines and readings adds to its stored table, oldest first.
WITH m AS (
    SELECT 'maintenance_events' AS table_name, CAST(created_date AS DATE) AS batch_date, maintenance_id AS k,
           vehicle_id IS NULL OR maintenance_type IS NULL OR service_date IS NULL AS bad,
           vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles) AS orphan
    FROM maintenance_events
),
e AS (
    SELECT 'rental_equipment', CAST(created_date AS DATE), rental_id || '/' || equipment_id, FALSE,
           rental_id NOT IN (SELECT rental_id FROM rentals) OR equipment_id NOT IN (SELECT equipment_id FROM equipment_inventory)
    FROM rental_equipment
),
v AS (
    SELECT 'vehicle_telemetry', CAST(created_date AS DATE), telemetry_id, vehicle_id IS NULL OR timestamp IS NULL,
           coalesce(vehicle_id NOT IN (SELECT vehicle_id FROM vehicles), FALSE) OR coalesce(rental_id NOT IN (SELECT rental_id FROM rentals), FALSE)
    FROM vehicle_telemetry
),
a AS (SELECT * FROM m UNION ALL SELECT * FROM e UNION ALL SELECT * FROM v),
n AS (SELECT *, row_number() OVER (PARTITION BY table_name, k ORDER BY batch_date) AS place FROM a),
b AS (
    SELECT table_name, batch_date, count(*) AS delivered, count(*) FILTER (place > 1) AS repeated, count(*) FILTER (place = 1 AND bad) AS rejected,
           count(*) FILTER (place = 1 AND NOT bad) AS appended, count(*) FILTER (place = 1 AND NOT bad AND orphan) AS orphans
    FROM n GROUP BY ALL
)
SELECT *, CAST(sum(appended) OVER (PARTITION BY table_name ORDER BY batch_date) AS BIGINT) AS stored_rows FROM b
