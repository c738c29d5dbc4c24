-- Repeated primary-key values (and vin) per table.
SELECT 'locations' AS table_name, 'location_id' AS key_columns, count(*) AS duplicate_values,
       coalesce(sum(n - 1), 0) AS extra_rows
FROM (SELECT location_id, count(*) AS n FROM locations WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1)
UNION ALL
SELECT 'vehicles' AS table_name, 'vehicle_id' AS key_columns, count(*) AS duplicate_values,
       coalesce(sum(n - 1), 0) AS extra_rows
FROM (SELECT vehicle_id, count(*) AS n FROM vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) > 1)
UNION ALL
SELECT 'vehicles' AS table_name, 'vin' AS key_columns, count(*) AS duplicate_values,
       coalesce(sum(n - 1), 0) AS extra_rows
FROM (SELECT vin, count(*) AS n FROM vehicles WHERE vin IS NOT NULL GROUP BY vin HAVING count(*) > 1)
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS key_columns, count(*) AS duplicate_values,
       coalesce(sum(n - 1), 0) AS extra_rows
FROM (SELECT customer_id, count(*) AS n FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'equipment_inventory' AS table_name, 'equipment_id' AS key_columns, count(*) AS duplicate_values,
       coalesce(sum(n - 1), 0) AS extra_rows
FROM (SELECT equipment_id, count(*) AS n FROM equipment_inventory WHERE equipment_id IS NOT NULL GROUP BY equipment_id HAVING count(*) > 1)
UNION ALL
SELECT 'rentals' AS table_name, 'rental_id' AS key_columns, count(*) AS duplicate_values,
       coalesce(sum(n - 1), 0) AS extra_rows
FROM (SELECT rental_id, count(*) AS n FROM rentals WHERE rental_id IS NOT NULL GROUP BY rental_id HAVING count(*) > 1)
UNION ALL
SELECT 'rental_equipment' AS table_name, 'rental_id,equipment_id' AS key_columns, count(*) AS duplicate_values,
       coalesce(sum(n - 1), 0) AS extra_rows
FROM (SELECT rental_id, equipment_id, count(*) AS n FROM rental_equipment WHERE rental_id IS NOT NULL AND equipment_id IS NOT NULL GROUP BY rental_id, equipment_id HAVING count(*) > 1)
UNION ALL
SELECT 'maintenance_events' AS table_name, 'maintenance_id' AS key_columns, count(*) AS duplicate_values,
       coalesce(sum(n - 1), 0) AS extra_rows
FROM (SELECT maintenance_id, count(*) AS n FROM maintenance_events WHERE maintenance_id IS NOT NULL GROUP BY maintenance_id HAVING count(*) > 1)
UNION ALL
SELECT 'vehicle_telemetry' AS table_name, 'telemetry_id' AS key_columns, count(*) AS duplicate_values,
       coalesce(sum(n - 1), 0) AS extra_rows
FROM (SELECT telemetry_id, count(*) AS n FROM vehicle_telemetry WHERE telemetry_id IS NOT NULL GROUP BY telemetry_id HAVING count(*) > 1)
