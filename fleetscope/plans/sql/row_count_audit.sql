-- Stored row counts of every raw table and the number of distinct rentals.
SELECT (SELECT count(*) FROM locations) AS locations,
       (SELECT count(*) FROM vehicles) AS vehicles,
       (SELECT count(*) FROM customers) AS customers,
       (SELECT count(*) FROM equipment_inventory) AS equipment_inventory,
       (SELECT count(*) FROM rentals) AS rentals,
       (SELECT count(*) FROM rental_equipment) AS rental_equipment,
       (SELECT count(*) FROM maintenance_events) AS maintenance_events,
       (SELECT count(*) FROM vehicle_telemetry) AS vehicle_telemetry,
       (SELECT count(DISTINCT rental_id) FROM rentals) AS current_rentals
