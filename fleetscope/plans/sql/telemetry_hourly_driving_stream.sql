-- Per vehicle and event hour: on-time driving measures and the count of late readings.
WITH t AS (
    SELECT *, created_date > timestamp + INTERVAL 2 HOUR AS late FROM (SELECT DISTINCT * FROM vehicle_telemetry)
)
SELECT vehicle_id, date_trunc('hour', timestamp) AS window_start,
       count(*) FILTER (WHERE NOT late) AS readings,
       count(*) FILTER (WHERE NOT late AND harsh_braking_event) AS harsh_braking,
       count(*) FILTER (WHERE NOT late AND harsh_acceleration_event) AS harsh_acceleration,
       count(*) FILTER (WHERE NOT late AND speeding_event) AS speeding,
       avg(speed_mph) FILTER (WHERE NOT late AND speed_mph < 200) AS avg_speed,
       max(speed_mph) FILTER (WHERE NOT late AND speed_mph < 200) AS max_speed,
       coalesce(sum(idle_time_minutes) FILTER (WHERE NOT late), 0) AS idle_minutes,
       count(*) FILTER (WHERE late) AS late_readings
FROM t GROUP BY 1, 2
