WITH items AS (
  SELECT * FROM equipment_inventory WHERE equipment_type IS NOT NULL AND equipment_name IS NOT NULL
), stock AS (
  SELECT location_id, equipment_type, equipment_name,
         sum(CASE WHEN is_active AND quantity_available > 0 THEN quantity_available ELSE 0 END) AS units
  FROM items GROUP BY ALL
), current_rentals AS (
  SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
), lines AS (
  SELECT * FROM rental_equipment QUALIFY row_number() OVER (PARTITION BY rental_id, equipment_id) = 1
), hires AS (
  SELECT r.pickup_location_id AS location_id, i.equipment_type, i.equipment_name, sum(coalesce(l.quantity, 1)) AS units
  FROM lines l JOIN current_rentals r USING (rental_id) JOIN items i ON i.equipment_id = l.equipment_id
  WHERE r.rental_status = 'Completed' AND r.rental_start_date >= TIMESTAMP '2024-06-15'
  GROUP BY ALL
)
SELECT location_id, equipment_type, equipment_name,
       CAST(coalesce(s.units, 0) AS BIGINT) AS stock_units, CAST(coalesce(h.units, 0) AS BIGINT) AS hired_units,
       CAST(greatest(coalesce(h.units, 0) - coalesce(s.units, 0), 0) AS BIGINT) AS reorder_units
FROM stock s FULL JOIN hires h USING (location_id, equipment_type, equipment_name)
WHERE location_id IN (SELECT location_id FROM locations)
