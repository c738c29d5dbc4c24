-- Each vehicle's latest service (latest date, then largest id).
SELECT vehicle_id, maintenance_id, service_date, maintenance_type, next_service_due_mileage, next_service_due_date
FROM maintenance_events
WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY service_date DESC, maintenance_id COLLATE C DESC) = 1
