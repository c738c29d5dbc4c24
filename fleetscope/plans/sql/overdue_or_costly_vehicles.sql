-- Vehicles overdue for service or with trailing-year repair cost of at least 1500.
WITH s AS (
    SELECT DISTINCT maintenance_id, vehicle_id, maintenance_type, service_date, parts_cost, labor_cost
    FROM maintenance_events WHERE service_date >= DATE '2024-06-15' AND maintenance_type = 'Repair'
),
r AS (SELECT vehicle_id, sum(parts_cost + labor_cost) AS cost FROM s GROUP BY vehicle_id),
v AS (
    SELECT v.vehicle_id,
           CASE WHEN next_maintenance_due_mileage - mileage <= 0 THEN 'Overdue'
                WHEN next_maintenance_due_mileage - mileage <= 500 THEN 'Due Soon'
                WHEN next_maintenance_due_mileage - mileage <= 1500 THEN 'Upcoming'
                ELSE 'Current' END AS maintenance_status,
           CAST(coalesce(r.cost, 0) AS DECIMAL(20,2)) AS repair_cost_12mo
    FROM vehicles v LEFT JOIN r ON v.vehicle_id = r.vehicle_id
)
SELECT vehicle_id, maintenance_status, repair_cost_12mo,
       maintenance_status = 'Overdue' AS is_overdue, repair_cost_12mo >= 1500 AS is_costly
FROM v WHERE maintenance_status = 'Overdue' OR repair_cost_12mo >= 1500
