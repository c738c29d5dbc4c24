-- Readings of another vehicle than the rented one, and the earliest reading of rentals that has one before pickup.
WITH a AS (
    SELECT 'vehicle_telemetry' AS source, telemetry_id AS reading_id, rental_id, vehicle_id, timestamp FROM vehicle_telemetry
    UNION
    SELECT 'tracker_readings', reading_id, rental_id, vehicle_id, timestamp FROM tracker_readings
),
c AS (
    SELECT rental_id, vehicle_id, rental_start_date FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
j AS (
    SELECT a.source, a.reading_id, a.rental_id, a.vehicle_id AS reading_vehicle_id, c.vehicle_id AS rental_vehicle_id,
           a.timestamp AS reading_time, c.rental_start_date AS pickup_time
    FROM a JOIN c ON a.rental_id = c.rental_id
),
f AS (SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY reading_time, source, reading_id) = 1)
SELECT 'wrong_vehicle' AS problem, * FROM j WHERE reading_vehicle_id <> rental_vehicle_id
UNION ALL
SELECT 'before_pickup', * FROM f WHERE reading_time < pickup_time
