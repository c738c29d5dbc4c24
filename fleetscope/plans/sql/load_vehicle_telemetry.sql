-- Device readings, each telemetry_id once.
SELECT DISTINCT telemetry_id, vehicle_id, rental_id, timestamp, latitude, longitude, speed_mph, engine_rpm, fuel_level_percent, engine_temperature_f, odometer_reading, harsh_braking_event, harsh_acceleration_event, speeding_event, idle_time_minutes, fuel_consumption_rate, created_date FROM vehicle_telemetry
