-- NULL key and required columns, and text over its declared length, per table and column.
SELECT 'locations' AS table_name, 'location_id' AS column_name, 'null' AS rule, count(*) FILTER (WHERE location_id IS NULL) AS violations FROM locations
UNION ALL
SELECT 'locations' AS table_name, 'location_name' AS column_name, 'null' AS rule, count(*) FILTER (WHERE location_name IS NULL) AS violations FROM locations
UNION ALL
SELECT 'locations', 'location_id', 'too_long', count(*) FILTER (WHERE length(location_id) > 20) FROM locations
UNION ALL
SELECT 'locations', 'location_name', 'too_long', count(*) FILTER (WHERE length(location_name) > 200) FROM locations
UNION ALL
SELECT 'locations', 'address', 'too_long', count(*) FILTER (WHERE length(address) > 500) FROM locations
UNION ALL
SELECT 'locations', 'city', 'too_long', count(*) FILTER (WHERE length(city) > 100) FROM locations
UNION ALL
SELECT 'locations', 'state', 'too_long', count(*) FILTER (WHERE length(state) > 50) FROM locations
UNION ALL
SELECT 'locations', 'zip_code', 'too_long', count(*) FILTER (WHERE length(zip_code) > 20) FROM locations
UNION ALL
SELECT 'locations', 'country', 'too_long', count(*) FILTER (WHERE length(country) > 50) FROM locations
UNION ALL
SELECT 'locations', 'location_type', 'too_long', count(*) FILTER (WHERE length(location_type) > 50) FROM locations
UNION ALL
SELECT 'locations', 'phone', 'too_long', count(*) FILTER (WHERE length(phone) > 20) FROM locations
UNION ALL
SELECT 'locations', 'hours_of_operation', 'too_long', count(*) FILTER (WHERE length(hours_of_operation) > 200) FROM locations
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicle_id' AS column_name, 'null' AS rule, count(*) FILTER (WHERE vehicle_id IS NULL) AS violations FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicle_type' AS column_name, 'null' AS rule, count(*) FILTER (WHERE vehicle_type IS NULL) AS violations FROM vehicles
UNION ALL
SELECT 'vehicles', 'vehicle_id', 'too_long', count(*) FILTER (WHERE length(vehicle_id) > 20) FROM vehicles
UNION ALL
SELECT 'vehicles', 'vin', 'too_long', count(*) FILTER (WHERE length(vin) > 17) FROM vehicles
UNION ALL
SELECT 'vehicles', 'vehicle_type', 'too_long', count(*) FILTER (WHERE length(vehicle_type) > 50) FROM vehicles
UNION ALL
SELECT 'vehicles', 'vehicle_subtype', 'too_long', count(*) FILTER (WHERE length(vehicle_subtype) > 50) FROM vehicles
UNION ALL
SELECT 'vehicles', 'make', 'too_long', count(*) FILTER (WHERE length(make) > 50) FROM vehicles
UNION ALL
SELECT 'vehicles', 'model', 'too_long', count(*) FILTER (WHERE length(model) > 50) FROM vehicles
UNION ALL
SELECT 'vehicles', 'license_plate', 'too_long', count(*) FILTER (WHERE length(license_plate) > 20) FROM vehicles
UNION ALL
SELECT 'vehicles', 'current_location_id', 'too_long', count(*) FILTER (WHERE length(current_location_id) > 20) FROM vehicles
UNION ALL
SELECT 'vehicles', 'vehicle_status', 'too_long', count(*) FILTER (WHERE length(vehicle_status) > 30) FROM vehicles
UNION ALL
SELECT 'vehicles', 'fuel_type', 'too_long', count(*) FILTER (WHERE length(fuel_type) > 20) FROM vehicles
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM customers
UNION ALL
SELECT 'customers', 'customer_id', 'too_long', count(*) FILTER (WHERE length(customer_id) > 20) FROM customers
UNION ALL
SELECT 'customers', 'first_name', 'too_long', count(*) FILTER (WHERE length(first_name) > 100) FROM customers
UNION ALL
SELECT 'customers', 'last_name', 'too_long', count(*) FILTER (WHERE length(last_name) > 100) FROM customers
UNION ALL
SELECT 'customers', 'email', 'too_long', count(*) FILTER (WHERE length(email) > 200) FROM customers
UNION ALL
SELECT 'customers', 'phone', 'too_long', count(*) FILTER (WHERE length(phone) > 20) FROM customers
UNION ALL
SELECT 'customers', 'drivers_license_number', 'too_long', count(*) FILTER (WHERE length(drivers_license_number) > 50) FROM customers
UNION ALL
SELECT 'customers', 'drivers_license_state', 'too_long', count(*) FILTER (WHERE length(drivers_license_state) > 50) FROM customers
UNION ALL
SELECT 'customers', 'address', 'too_long', count(*) FILTER (WHERE length(address) > 500) FROM customers
UNION ALL
SELECT 'customers', 'city', 'too_long', count(*) FILTER (WHERE length(city) > 100) FROM customers
UNION ALL
SELECT 'customers', 'state', 'too_long', count(*) FILTER (WHERE length(state) > 50) FROM customers
UNION ALL
SELECT 'customers', 'zip_code', 'too_long', count(*) FILTER (WHERE length(zip_code) > 20) FROM customers
UNION ALL
SELECT 'customers', 'country', 'too_long', count(*) FILTER (WHERE length(country) > 50) FROM customers
UNION ALL
SELECT 'customers', 'customer_tier', 'too_long', count(*) FILTER (WHERE length(customer_tier) > 20) FROM customers
UNION ALL
SELECT 'customers', 'credit_score_range', 'too_long', count(*) FILTER (WHERE length(credit_score_range) > 20) FROM customers
UNION ALL
SELECT 'equipment_inventory' AS table_name, 'equipment_id' AS column_name, 'null' AS rule, count(*) FILTER (WHERE equipment_id IS NULL) AS violations FROM equipment_inventory
UNION ALL
SELECT 'equipment_inventory' AS table_name, 'equipment_type' AS column_name, 'null' AS rule, count(*) FILTER (WHERE equipment_type IS NULL) AS violations FROM equipment_inventory
UNION ALL
SELECT 'equipment_inventory', 'equipment_id', 'too_long', count(*) FILTER (WHERE length(equipment_id) > 20) FROM equipment_inventory
UNION ALL
SELECT 'equipment_inventory', 'equipment_type', 'too_long', count(*) FILTER (WHERE length(equipment_type) > 50) FROM equipment_inventory
UNION ALL
SELECT 'equipment_inventory', 'equipment_name', 'too_long', count(*) FILTER (WHERE length(equipment_name) > 100) FROM equipment_inventory
UNION ALL
SELECT 'equipment_inventory', 'location_id', 'too_long', count(*) FILTER (WHERE length(location_id) > 20) FROM equipment_inventory
UNION ALL
SELECT 'rentals' AS table_name, 'rental_id' AS column_name, 'null' AS rule, count(*) FILTER (WHERE rental_id IS NULL) AS violations FROM rentals
UNION ALL
SELECT 'rentals' AS table_name, 'customer_id' AS column_name, 'null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM rentals
UNION ALL
SELECT 'rentals' AS table_name, 'vehicle_id' AS column_name, 'null' AS rule, count(*) FILTER (WHERE vehicle_id IS NULL) AS violations FROM rentals
UNION ALL
SELECT 'rentals' AS table_name, 'pickup_location_id' AS column_name, 'null' AS rule, count(*) FILTER (WHERE pickup_location_id IS NULL) AS violations FROM rentals
UNION ALL
SELECT 'rentals' AS table_name, 'rental_start_date' AS column_name, 'null' AS rule, count(*) FILTER (WHERE rental_start_date IS NULL) AS violations FROM rentals
UNION ALL
SELECT 'rentals', 'rental_id', 'too_long', count(*) FILTER (WHERE length(rental_id) > 20) FROM rentals
UNION ALL
SELECT 'rentals', 'customer_id', 'too_long', count(*) FILTER (WHERE length(customer_id) > 20) FROM rentals
UNION ALL
SELECT 'rentals', 'vehicle_id', 'too_long', count(*) FILTER (WHERE length(vehicle_id) > 20) FROM rentals
UNION ALL
SELECT 'rentals', 'pickup_location_id', 'too_long', count(*) FILTER (WHERE length(pickup_location_id) > 20) FROM rentals
UNION ALL
SELECT 'rentals', 'dropoff_location_id', 'too_long', count(*) FILTER (WHERE length(dropoff_location_id) > 20) FROM rentals
UNION ALL
SELECT 'rentals', 'payment_method', 'too_long', count(*) FILTER (WHERE length(payment_method) > 30) FROM rentals
UNION ALL
SELECT 'rentals', 'rental_status', 'too_long', count(*) FILTER (WHERE length(rental_status) > 30) FROM rentals
UNION ALL
SELECT 'rentals', 'reservation_channel', 'too_long', count(*) FILTER (WHERE length(reservation_channel) > 30) FROM rentals
UNION ALL
SELECT 'rental_equipment' AS table_name, 'rental_id' AS column_name, 'null' AS rule, count(*) FILTER (WHERE rental_id IS NULL) AS violations FROM rental_equipment
UNION ALL
SELECT 'rental_equipment' AS table_name, 'equipment_id' AS column_name, 'null' AS rule, count(*) FILTER (WHERE equipment_id IS NULL) AS violations FROM rental_equipment
UNION ALL
SELECT 'rental_equipment', 'rental_id', 'too_long', count(*) FILTER (WHERE length(rental_id) > 20) FROM rental_equipment
UNION ALL
SELECT 'rental_equipment', 'equipment_id', 'too_long', count(*) FILTER (WHERE length(equipment_id) > 20) FROM rental_equipment
UNION ALL
SELECT 'maintenance_events' AS table_name, 'maintenance_id' AS column_name, 'null' AS rule, count(*) FILTER (WHERE maintenance_id IS NULL) AS violations FROM maintenance_events
UNION ALL
SELECT 'maintenance_events' AS table_name, 'vehicle_id' AS column_name, 'null' AS rule, count(*) FILTER (WHERE vehicle_id IS NULL) AS violations FROM maintenance_events
UNION ALL
SELECT 'maintenance_events' AS table_name, 'maintenance_type' AS column_name, 'null' AS rule, count(*) FILTER (WHERE maintenance_type IS NULL) AS violations FROM maintenance_events
UNION ALL
SELECT 'maintenance_events' AS table_name, 'service_date' AS column_name, 'null' AS rule, count(*) FILTER (WHERE service_date IS NULL) AS violations FROM maintenance_events
UNION ALL
SELECT 'maintenance_events', 'maintenance_id', 'too_long', count(*) FILTER (WHERE length(maintenance_id) > 20) FROM maintenance_events
UNION ALL
SELECT 'maintenance_events', 'vehicle_id', 'too_long', count(*) FILTER (WHERE length(vehicle_id) > 20) FROM maintenance_events
UNION ALL
SELECT 'maintenance_events', 'maintenance_type', 'too_long', count(*) FILTER (WHERE length(maintenance_type) > 50) FROM maintenance_events
UNION ALL
SELECT 'maintenance_events', 'maintenance_category', 'too_long', count(*) FILTER (WHERE length(maintenance_category) > 50) FROM maintenance_events
UNION ALL
SELECT 'maintenance_events', 'service_provider', 'too_long', count(*) FILTER (WHERE length(service_provider) > 100) FROM maintenance_events
UNION ALL
SELECT 'maintenance_events', 'technician_id', 'too_long', count(*) FILTER (WHERE length(technician_id) > 20) FROM maintenance_events
UNION ALL
SELECT 'vehicle_telemetry' AS table_name, 'telemetry_id' AS column_name, 'null' AS rule, count(*) FILTER (WHERE telemetry_id IS NULL) AS violations FROM vehicle_telemetry
UNION ALL
SELECT 'vehicle_telemetry' AS table_name, 'vehicle_id' AS column_name, 'null' AS rule, count(*) FILTER (WHERE vehicle_id IS NULL) AS violations FROM vehicle_telemetry
UNION ALL
SELECT 'vehicle_telemetry' AS table_name, 'timestamp' AS column_name, 'null' AS rule, count(*) FILTER (WHERE timestamp IS NULL) AS violations FROM vehicle_telemetry
UNION ALL
SELECT 'vehicle_telemetry', 'telemetry_id', 'too_long', count(*) FILTER (WHERE length(telemetry_id) > 30) FROM vehicle_telemetry
UNION ALL
SELECT 'vehicle_telemetry', 'vehicle_id', 'too_long', count(*) FILTER (WHERE length(vehicle_id) > 20) FROM vehicle_telemetry
UNION ALL
SELECT 'vehicle_telemetry', 'rental_id', 'too_long', count(*) FILTER (WHERE length(rental_id) > 20) FROM vehicle_telemetry
