-- Vehicles stored as delivered, in the declared columns.
SELECT vehicle_id, vin, vehicle_type, vehicle_subtype, make, model, year, license_plate, current_location_id, vehicle_status, mileage, fuel_type, cargo_capacity_cubic_feet, max_load_weight_lbs, daily_rate, mileage_rate, acquisition_date, last_maintenance_date, next_maintenance_due_mileage, is_active, created_date, updated_date FROM vehicles
