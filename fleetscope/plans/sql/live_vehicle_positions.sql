-- Each vehicle's latest positioned reading by (timestamp, telemetry_id).
WITH t AS (SELECT DISTINCT * FROM vehicle_telemetry WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT vehicle_id, telemetry_id, timestamp, latitude, longitude, speed_mph, fuel_level_percent, rental_id
FROM t
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp DESC, telemetry_id COLLATE C DESC) = 1
