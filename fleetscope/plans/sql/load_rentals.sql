-- Current version of each rental with recomputed total and normalised status; incomplete ones held back.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
)
SELECT rental_id, customer_id, vehicle_id, pickup_location_id, dropoff_location_id, rental_start_date, rental_end_date, planned_return_date, actual_return_date, start_mileage, end_mileage, miles_driven, rental_duration_hours, base_rate, mileage_charges, equipment_charges, fuel_charges, late_fees, damage_fees, CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2)) AS total_amount, payment_method, CASE lower(trim(rental_status)) WHEN 'reserved' THEN 'Reserved' WHEN 'active' THEN 'Active'
            WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled' ELSE rental_status END AS rental_status, reservation_channel, customer_rating, created_date, updated_date
FROM cur
WHERE customer_id IS NOT NULL AND vehicle_id IS NOT NULL AND pickup_location_id IS NOT NULL AND rental_start_date IS NOT NULL
