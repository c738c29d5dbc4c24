-- Trips: readings of a vehicle that follow each other within 60 minutes.
WITH d AS (
    SELECT DISTINCT telemetry_id, vehicle_id, timestamp, harsh_braking_event, harsh_acceleration_event, speeding_event, idle_time_minutes, odometer_reading
    FROM vehicle_telemetry
),
g AS (SELECT *, lag(timestamp) OVER (PARTITION BY vehicle_id ORDER BY timestamp, telemetry_id) AS earlier FROM d),
n AS (
    SELECT *, sum(CASE WHEN timestamp <= earlier + INTERVAL 60 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY vehicle_id ORDER BY timestamp, telemetry_id ROWS UNBOUNDED PRECEDING) AS trip
    FROM g
)
SELECT vehicle_id, min(timestamp) AS trip_start, max(timestamp) AS trip_end, count(*) AS readings,
       count(*) FILTER (harsh_braking_event OR harsh_acceleration_event) AS harsh_events, count(*) FILTER (speeding_event) AS speeding_readings,
       sum(idle_time_minutes) AS idle_minutes, max(odometer_reading) - min(odometer_reading) AS odometer_miles
FROM n GROUP BY vehicle_id, trip
