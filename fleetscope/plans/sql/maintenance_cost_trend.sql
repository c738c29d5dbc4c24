-- Services, cost and downtime per month and service type.
WITH s AS (
    SELECT DISTINCT maintenance_id, service_date, maintenance_type, parts_cost, labor_cost, vehicle_out_of_service_hours
    FROM maintenance_events
)
SELECT date_trunc('month', service_date) AS month, maintenance_type,
       count(*) AS events,
       CAST(sum(parts_cost + labor_cost) AS DECIMAL(20,2)) AS cost,
       sum(vehicle_out_of_service_hours) AS downtime_hours
FROM s GROUP BY 1, 2
