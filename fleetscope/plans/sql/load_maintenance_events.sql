-- Services once each with total cost recomputed; rows missing type, vehicle or date held back.
WITH s AS (SELECT DISTINCT * FROM maintenance_events)
SELECT maintenance_id, vehicle_id, maintenance_type, maintenance_category, description, service_date, mileage_at_service, labor_hours, parts_cost, labor_cost, CAST(parts_cost + labor_cost AS DECIMAL(8,2)) AS total_cost, service_provider, technician_id, vehicle_out_of_service_hours, next_service_due_mileage, next_service_due_date, warranty_claim, created_date, updated_date FROM s
WHERE maintenance_type IS NOT NULL AND vehicle_id IS NOT NULL AND service_date IS NOT NULL
