-- Values outside each enumerated column's allowed list, and ratings outside 1-5.
SELECT 'locations' AS table_name, 'location_type' AS column_name, count(*) FILTER (WHERE location_type IS NOT NULL AND location_type NOT IN ('Company Store', 'Dealer', 'Container Site')) AS violations FROM locations
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicle_type' AS column_name, count(*) FILTER (WHERE vehicle_type IS NOT NULL AND vehicle_type NOT IN ('Pickup Truck', 'Cargo Van', 'Moving Truck', 'Trailer')) AS violations FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicle_status' AS column_name, count(*) FILTER (WHERE vehicle_status IS NOT NULL AND vehicle_status NOT IN ('Available', 'Rented', 'Maintenance', 'Out of Service')) AS violations FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'fuel_type' AS column_name, count(*) FILTER (WHERE fuel_type IS NOT NULL AND fuel_type NOT IN ('Gasoline', 'Diesel', 'Electric')) AS violations FROM vehicles
UNION ALL
SELECT 'customers' AS table_name, 'customer_tier' AS column_name, count(*) FILTER (WHERE customer_tier IS NOT NULL AND customer_tier NOT IN ('Standard', 'Pro', 'Business')) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'credit_score_range' AS column_name, count(*) FILTER (WHERE credit_score_range IS NOT NULL AND credit_score_range NOT IN ('300-579', '580-669', '670-739', '740-799', '800-850')) AS violations FROM customers
UNION ALL
SELECT 'equipment_inventory' AS table_name, 'equipment_type' AS column_name, count(*) FILTER (WHERE equipment_type IS NOT NULL AND equipment_type NOT IN ('Dolly', 'Furniture Pad', 'Tie Down', 'Box', 'Tape')) AS violations FROM equipment_inventory
UNION ALL
SELECT 'rentals' AS table_name, 'payment_method' AS column_name, count(*) FILTER (WHERE payment_method IS NOT NULL AND payment_method NOT IN ('Credit Card', 'Debit Card', 'Cash', 'Corporate Account')) AS violations FROM rentals
UNION ALL
SELECT 'rentals' AS table_name, 'rental_status' AS column_name, count(*) FILTER (WHERE rental_status IS NOT NULL AND rental_status NOT IN ('Reserved', 'Active', 'Completed', 'Cancelled')) AS violations FROM rentals
UNION ALL
SELECT 'rentals' AS table_name, 'reservation_channel' AS column_name, count(*) FILTER (WHERE reservation_channel IS NOT NULL AND reservation_channel NOT IN ('Website', 'Mobile App', 'Phone', 'In-Store')) AS violations FROM rentals
UNION ALL
SELECT 'maintenance_events' AS table_name, 'maintenance_type' AS column_name, count(*) FILTER (WHERE maintenance_type IS NOT NULL AND maintenance_type NOT IN ('Preventive', 'Repair', 'Inspection', 'Recall')) AS violations FROM maintenance_events
UNION ALL
SELECT 'maintenance_events' AS table_name, 'maintenance_category' AS column_name, count(*) FILTER (WHERE maintenance_category IS NOT NULL AND maintenance_category NOT IN ('Engine', 'Transmission', 'Brakes', 'Tires', 'Body', 'Electrical')) AS violations FROM maintenance_events
UNION ALL
SELECT 'maintenance_events' AS table_name, 'service_provider' AS column_name, count(*) FILTER (WHERE service_provider IS NOT NULL AND service_provider NOT IN ('In-House Service', 'Third Party Shop')) AS violations FROM maintenance_events
UNION ALL
SELECT 'rentals' AS table_name, 'customer_rating' AS column_name, count(*) FILTER (WHERE customer_rating IS NOT NULL AND (customer_rating < 1 OR customer_rating > 5)) AS violations FROM rentals
