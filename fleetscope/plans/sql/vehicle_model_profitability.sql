WITH rental_stats AS (
-- Trailing-year completed rentals per vehicle: totals, means, utilization and labels.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
a AS (
    SELECT vehicle_id, count(*) AS n, sum(CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2))) AS revenue, sum(miles_driven) AS miles,
           avg(date_diff('hour', rental_start_date, actual_return_date)) AS hours,
           avg(customer_rating) AS rating,
           sum(date_diff('day', CAST(rental_start_date AS DATE), CAST(actual_return_date AS DATE))) AS days
    FROM cur WHERE rental_status = 'Completed' AND rental_start_date >= TIMESTAMP '2024-06-15 00:00:00'
    GROUP BY vehicle_id
)
SELECT v.vehicle_id,
       coalesce(a.n, 0) AS total_rentals_12mo,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(20,2)) AS total_revenue_12mo,
       coalesce(a.miles, 0) AS total_miles_driven_12mo,
       coalesce(a.hours, 0.0) AS avg_rental_duration_hours,
       coalesce(a.rating, 0.0) AS avg_customer_rating,
       sign(coalesce(a.days, 0)) * CAST((2000 * abs(coalesce(a.days, 0)) + 365) // 730 AS DECIMAL(18,0)) * 0.1 AS utilization_rate_percent,
       CASE WHEN (date_diff('day', v.acquisition_date, DATE '2025-06-15')) = 0 OR (date_diff('day', v.acquisition_date, DATE '2025-06-15')) IS NULL OR (CAST(coalesce(a.revenue, 0) * 100 AS BIGINT)) IS NULL THEN NULL ELSE sign(CAST(coalesce(a.revenue, 0) * 100 AS BIGINT)) * sign(date_diff('day', v.acquisition_date, DATE '2025-06-15')) * CAST((2 * abs(CAST(coalesce(a.revenue, 0) * 100 AS BIGINT)) + abs(date_diff('day', v.acquisition_date, DATE '2025-06-15'))) // (2 * abs(date_diff('day', v.acquisition_date, DATE '2025-06-15'))) AS DECIMAL(18,0)) * 0.01 END AS revenue_per_day_owned,
       CASE WHEN coalesce(a.n, 0) = 0 THEN 'No Activity' WHEN a.n < 12 THEN 'Low Activity'
            WHEN a.n < 50 THEN 'Moderate Activity' ELSE 'High Activity' END AS activity_level,
       CASE WHEN coalesce(a.rating, 0) >= 4.5 THEN 'Excellent' WHEN coalesce(a.rating, 0) >= 4 THEN 'Good'
            WHEN coalesce(a.rating, 0) >= 3 THEN 'Fair' WHEN coalesce(a.rating, 0) > 0 THEN 'Poor'
            ELSE 'No Ratings' END AS customer_satisfaction_level
FROM vehicles v LEFT JOIN a ON v.vehicle_id = a.vehicle_id
), service_stats AS (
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
), models AS (
  SELECT vehicle_type, make, model, count(*) AS vehicles,
         sum(total_revenue_12mo) AS revenue, sum(cost_12mo) AS cost
  FROM vehicles JOIN rental_stats USING (vehicle_id) JOIN service_stats USING (vehicle_id)
  GROUP BY ALL
), cents AS (SELECT *, CAST((revenue - cost) * 100 AS BIGINT) AS profit FROM models)
SELECT vehicle_type, make, model, vehicles,
       CAST(revenue AS DECIMAL(20,2)) AS revenue_12mo, CAST(cost AS DECIMAL(20,2)) AS maintenance_cost_12mo,
       CAST(revenue - cost AS DECIMAL(20,2)) AS profit_12mo,
       CAST(sign(profit) * ((2 * abs(profit) + vehicles) // (2 * vehicles)) / 100.0 AS DECIMAL(20,2)) AS profit_per_vehicle
FROM cents
