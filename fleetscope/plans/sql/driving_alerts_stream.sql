-- One alert per reading and condition that holds.
WITH t AS (SELECT DISTINCT * FROM vehicle_telemetry)
SELECT telemetry_id, 'harsh_braking' AS alert_type, vehicle_id, rental_id, timestamp, speed_mph FROM t WHERE harsh_braking_event
UNION ALL SELECT telemetry_id, 'harsh_acceleration', vehicle_id, rental_id, timestamp, speed_mph FROM t WHERE harsh_acceleration_event
UNION ALL SELECT telemetry_id, 'speeding', vehicle_id, rental_id, timestamp, speed_mph FROM t WHERE speeding_event
UNION ALL SELECT telemetry_id, 'speed_sensor_fault', vehicle_id, rental_id, timestamp, speed_mph FROM t WHERE speed_mph >= 200
