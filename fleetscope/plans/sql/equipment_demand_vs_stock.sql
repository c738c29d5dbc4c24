-- Trailing-year equipment hires against active units in stock, per catalogue item.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
lines AS (
    SELECT DISTINCT rental_id, equipment_id, quantity, total_charge FROM rental_equipment
    WHERE rental_id IN (SELECT rental_id FROM cur WHERE rental_start_date >= TIMESTAMP '2024-06-15 00:00:00')
),
hires AS (
    SELECT e.equipment_type, e.equipment_name, count(*) AS hire_lines, sum(l.quantity) AS hired_quantity,
           CAST(sum(l.total_charge) AS DECIMAL(20,2)) AS hire_revenue
    FROM lines l LEFT JOIN equipment_inventory e ON l.equipment_id = e.equipment_id
    GROUP BY 1, 2
),
stock AS (
    SELECT equipment_type, equipment_name, sum(quantity_available) AS units
    FROM equipment_inventory WHERE is_active AND quantity_available > 0 GROUP BY 1, 2
),
j AS (
    SELECT coalesce(h.equipment_type, s.equipment_type) AS equipment_type,
           coalesce(h.equipment_name, s.equipment_name) AS equipment_name,
           coalesce(h.hire_lines, 0) AS hire_lines, coalesce(h.hired_quantity, 0) AS hired_quantity,
           h.hire_revenue, coalesce(s.units, 0) AS units_in_stock
    FROM hires h FULL OUTER JOIN stock s
      ON h.equipment_type IS NOT DISTINCT FROM s.equipment_type AND h.equipment_name IS NOT DISTINCT FROM s.equipment_name
)
SELECT *, CASE WHEN units_in_stock = 0 THEN NULL
               ELSE CAST((2 * 100 * hired_quantity + units_in_stock) // (2 * units_in_stock) AS DECIMAL(18,0)) * 0.01 END
          AS hires_per_unit
FROM j
