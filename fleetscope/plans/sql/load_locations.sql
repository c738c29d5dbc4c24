-- Sites stored as delivered, in the declared columns.
SELECT location_id, location_name, address, city, state, zip_code, country, latitude, longitude, location_type, phone, hours_of_operation, is_active, created_date, updated_date FROM locations
