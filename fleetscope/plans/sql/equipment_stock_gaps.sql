-- Catalogue items each active site does not stock.
WITH catalogue AS (
    SELECT DISTINCT equipment_type, equipment_name FROM equipment_inventory
    WHERE equipment_type IS NOT NULL AND equipment_name IS NOT NULL
)
SELECT l.location_id, c.equipment_type, c.equipment_name
FROM locations l, catalogue c
WHERE l.is_active
  AND NOT EXISTS (
      SELECT 1 FROM equipment_inventory e
      WHERE e.location_id = l.location_id AND e.equipment_type = c.equipment_type
        AND e.equipment_name = c.equipment_name AND e.is_active AND e.quantity_available > 0)
