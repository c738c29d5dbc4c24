-- Non-NULL references with no parent row, per foreign key.
SELECT 'vehicles' AS child_table, 'current_location_id' AS child_column, 'locations' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.current_location_id) AS orphan_values
FROM vehicles x WHERE x.current_location_id IS NOT NULL AND x.current_location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
UNION ALL
SELECT 'equipment_inventory' AS child_table, 'location_id' AS child_column, 'locations' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.location_id) AS orphan_values
FROM equipment_inventory x WHERE x.location_id IS NOT NULL AND x.location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
UNION ALL
SELECT 'rentals' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.customer_id) AS orphan_values
FROM rentals x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'rentals' AS child_table, 'vehicle_id' AS child_column, 'vehicles' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.vehicle_id) AS orphan_values
FROM rentals x WHERE x.vehicle_id IS NOT NULL AND x.vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
UNION ALL
SELECT 'rentals' AS child_table, 'pickup_location_id' AS child_column, 'locations' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.pickup_location_id) AS orphan_values
FROM rentals x WHERE x.pickup_location_id IS NOT NULL AND x.pickup_location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
UNION ALL
SELECT 'rentals' AS child_table, 'dropoff_location_id' AS child_column, 'locations' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.dropoff_location_id) AS orphan_values
FROM rentals x WHERE x.dropoff_location_id IS NOT NULL AND x.dropoff_location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
UNION ALL
SELECT 'vehicle_telemetry' AS child_table, 'vehicle_id' AS child_column, 'vehicles' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.vehicle_id) AS orphan_values
FROM vehicle_telemetry x WHERE x.vehicle_id IS NOT NULL AND x.vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
UNION ALL
SELECT 'vehicle_telemetry' AS child_table, 'rental_id' AS child_column, 'rentals' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.rental_id) AS orphan_values
FROM vehicle_telemetry x WHERE x.rental_id IS NOT NULL AND x.rental_id NOT IN (SELECT rental_id FROM rentals WHERE rental_id IS NOT NULL)
UNION ALL
SELECT 'maintenance_events' AS child_table, 'vehicle_id' AS child_column, 'vehicles' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.vehicle_id) AS orphan_values
FROM maintenance_events x WHERE x.vehicle_id IS NOT NULL AND x.vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
UNION ALL
SELECT 'rental_equipment' AS child_table, 'rental_id' AS child_column, 'rentals' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.rental_id) AS orphan_values
FROM rental_equipment x WHERE x.rental_id IS NOT NULL AND x.rental_id NOT IN (SELECT rental_id FROM rentals WHERE rental_id IS NOT NULL)
UNION ALL
SELECT 'rental_equipment' AS child_table, 'equipment_id' AS child_column, 'equipment_inventory' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT x.equipment_id) AS orphan_values
FROM rental_equipment x WHERE x.equipment_id IS NOT NULL AND x.equipment_id NOT IN (SELECT equipment_id FROM equipment_inventory WHERE equipment_id IS NOT NULL)
