-- The ten costliest vehicles to maintain, with cost split by category into parts and labour.
WITH s AS (
    SELECT DISTINCT maintenance_id, vehicle_id, maintenance_category, service_date, parts_cost, labor_cost
    FROM maintenance_events WHERE service_date >= DATE '2024-06-15'
),
c AS (
    SELECT v.vehicle_id, CAST(coalesce(sum(s.parts_cost + s.labor_cost), 0) AS DECIMAL(20,2)) AS cost
    FROM vehicles v LEFT JOIN s ON v.vehicle_id = s.vehicle_id GROUP BY v.vehicle_id
),
top AS (SELECT * FROM (SELECT row_number() OVER (ORDER BY cost DESC, vehicle_id COLLATE C) AS rank, * FROM c) WHERE rank <= 10)
SELECT t.rank, t.vehicle_id, t.cost AS vehicle_cost_12mo, s.maintenance_category,
       CAST(sum(s.parts_cost) AS DECIMAL(20,2)) AS parts_cost, CAST(sum(s.labor_cost) AS DECIMAL(20,2)) AS labor_cost
FROM top t JOIN s ON t.vehicle_id = s.vehicle_id
GROUP BY 1, 2, 3, 4
