-- Vehicles due or overdue for service now based at one of the ten busiest pickup sites.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
g AS (
    SELECT pickup_location_id AS location_id, count(*) AS rentals FROM cur WHERE rental_status = 'Completed' GROUP BY 1
),
top AS (SELECT * FROM (SELECT row_number() OVER (ORDER BY rentals DESC, location_id COLLATE C) AS rank, * FROM g) WHERE rank <= 10)
SELECT v.vehicle_id, v.current_location_id, t.rank AS location_rank,
       v.next_maintenance_due_mileage - v.mileage AS miles_to_next_maintenance,
       CASE WHEN v.next_maintenance_due_mileage - v.mileage <= 0 THEN 'Overdue' ELSE 'Due Soon' END AS maintenance_status
FROM vehicles v JOIN top t ON v.current_location_id = t.location_id
WHERE v.next_maintenance_due_mileage - v.mileage <= 500
