-- Per rental: reading count, span, odometer distance, events, idling, economy, readings after return.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
t AS (SELECT DISTINCT * FROM vehicle_telemetry WHERE rental_id IS NOT NULL)
SELECT t.rental_id, count(*) AS readings, min(t.timestamp) AS first_reading, max(t.timestamp) AS last_reading,
       max(t.odometer_reading) - min(t.odometer_reading) AS odometer_miles,
       count(*) FILTER (WHERE t.harsh_braking_event OR t.harsh_acceleration_event) AS harsh_events,
       count(*) FILTER (WHERE t.speeding_event) AS speeding_readings,
       sum(t.idle_time_minutes) AS idle_minutes,
       avg(t.fuel_consumption_rate) AS avg_mpg,
       count(*) FILTER (WHERE t.timestamp > c.actual_return_date) AS after_return
FROM t LEFT JOIN cur c ON t.rental_id = c.rental_id
GROUP BY t.rental_id
