-- Vehicles overdue or due for service within 500 miles.
SELECT vehicle_id, vehicle_type, current_location_id,
       next_maintenance_due_mileage - mileage AS miles_to_next_maintenance,
       CASE WHEN next_maintenance_due_mileage - mileage <= 0 THEN 'Overdue' ELSE 'Due Soon' END AS maintenance_status
FROM vehicles
WHERE next_maintenance_due_mileage - mileage <= 500
