-- Trailing-year services per vehicle with reliability and cost bands.
WITH s AS (
    SELECT DISTINCT maintenance_id, vehicle_id, maintenance_type, maintenance_category, service_date, parts_cost,
           labor_cost, vehicle_out_of_service_hours, warranty_claim
    FROM maintenance_events WHERE service_date >= DATE '2024-06-15'
),
m AS (
    SELECT vehicle_id, count(*) AS events, sum(parts_cost + labor_cost) AS cost,
           count(*) FILTER (WHERE maintenance_type = 'Preventive') AS prev,
           count(*) FILTER (WHERE maintenance_type = 'Repair') AS rep,
           sum(vehicle_out_of_service_hours) AS down,
           count(*) FILTER (WHERE warranty_claim) AS warr
    FROM s GROUP BY vehicle_id
)
SELECT v.vehicle_id,
       coalesce(m.events, 0) AS events_12mo,
       CAST(coalesce(m.cost, 0) AS DECIMAL(20,2)) AS cost_12mo,
       coalesce(m.prev, 0) AS preventive_12mo,
       coalesce(m.rep, 0) AS repairs_12mo,
       coalesce(m.down, 0) AS downtime_hours_12mo,
       coalesce(m.warr, 0) AS warranty_claims_12mo,
       CASE WHEN coalesce(m.rep, 0) = 0 THEN 'Excellent' WHEN m.rep <= 2 THEN 'Good' WHEN m.rep <= 5 THEN 'Fair' ELSE 'Poor' END
           AS reliability_rating,
       CASE WHEN coalesce(m.cost, 0) < 500 THEN 'Low Cost' WHEN m.cost < 1500 THEN 'Moderate Cost'
            WHEN m.cost < 3000 THEN 'High Cost' ELSE 'Very High Cost' END AS maintenance_cost_category
FROM vehicles v LEFT JOIN m ON v.vehicle_id = m.vehicle_id
