-- Customers stored as delivered, in the declared columns.
SELECT customer_id, first_name, last_name, email, phone, date_of_birth, drivers_license_number, drivers_license_state, address, city, state, zip_code, country, customer_since, customer_tier, total_rentals, total_spent, credit_score_range, is_active, created_date, updated_date FROM customers
