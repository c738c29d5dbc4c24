-- Equipment inventory stored as delivered, in the declared columns.
SELECT equipment_id, equipment_type, equipment_name, location_id, quantity_available, daily_rate, replacement_cost, is_active, created_date, updated_date FROM equipment_inventory
