-- One enriched row per current rental.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
ra AS (
    SELECT r.rental_id, r.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.customer_tier, c.customer_since,
           r.vehicle_id, v.vehicle_type, v.vehicle_subtype, v.make || ' ' || v.model AS vehicle_make_model, v.year AS vehicle_year,
           r.pickup_location_id, p.city AS pickup_city, p.state AS pickup_state, p.location_type AS pickup_location_type,
           r.dropoff_location_id, d.city AS dropoff_city, d.state AS dropoff_state,
           CASE WHEN r.pickup_location_id = r.dropoff_location_id THEN 'Round Trip'
                WHEN p.city = d.city THEN 'Local One-Way'
                WHEN p.state = d.state THEN 'In-State One-Way'
                ELSE 'Interstate One-Way' END AS trip_type,
           r.rental_start_date, r.rental_end_date, r.actual_return_date,
           date_diff('hour', r.rental_start_date, r.actual_return_date) AS actual_rental_hours,
           date_diff('hour', r.rental_end_date, r.actual_return_date) AS late_hours,
           coalesce(r.actual_return_date > r.rental_end_date, false) AS is_late_return,
           r.miles_driven, r.base_rate, r.mileage_charges, r.equipment_charges, r.fuel_charges, r.late_fees, r.damage_fees,
           CAST(r.base_rate + r.mileage_charges + r.equipment_charges + r.fuel_charges + r.late_fees + r.damage_fees AS DECIMAL(10,2)) AS total_amount,
           r.payment_method, r.rental_status, r.reservation_channel, r.customer_rating
    FROM cur r
    LEFT JOIN customers c ON r.customer_id = c.customer_id
    LEFT JOIN vehicles v ON r.vehicle_id = v.vehicle_id
    LEFT JOIN locations p ON r.pickup_location_id = p.location_id
    LEFT JOIN locations d ON r.dropoff_location_id = d.location_id
),
rav AS (
    SELECT ra.*,
           CASE WHEN (miles_driven) = 0 OR (miles_driven) IS NULL OR (CAST(total_amount * 100 AS BIGINT)) IS NULL THEN NULL ELSE sign(CAST(total_amount * 100 AS BIGINT)) * sign(miles_driven) * CAST((2 * abs(CAST(total_amount * 100 AS BIGINT)) + abs(miles_driven)) // (2 * abs(miles_driven)) AS DECIMAL(18,0)) * 0.01 END AS revenue_per_mile,
           CASE WHEN (actual_rental_hours) = 0 OR (actual_rental_hours) IS NULL OR (CAST(total_amount * 100 AS BIGINT)) IS NULL THEN NULL ELSE sign(CAST(total_amount * 100 AS BIGINT)) * sign(actual_rental_hours) * CAST((2 * abs(CAST(total_amount * 100 AS BIGINT)) + abs(actual_rental_hours)) // (2 * abs(actual_rental_hours)) AS DECIMAL(18,0)) * 0.01 END AS revenue_per_hour,
           CASE WHEN miles_driven = 0 THEN 'No Miles'
                WHEN miles_driven <= 50 THEN 'Short Distance (≤50 mi)'
                WHEN miles_driven <= 200 THEN 'Medium Distance (51-200 mi)'
                WHEN miles_driven <= 500 THEN 'Long Distance (201-500 mi)'
                ELSE 'Very Long Distance (>500 mi)' END AS distance_category,
           CASE WHEN actual_rental_hours <= 24 THEN 'Same Day' WHEN actual_rental_hours <= 72 THEN '2-3 Days'
                WHEN actual_rental_hours <= 168 THEN '4-7 Days' ELSE 'Extended (>1 week)' END AS duration_category,
           year(rental_start_date) AS rental_year, month(rental_start_date) AS rental_month,
           strftime(rental_start_date, '%b') AS rental_month_name, quarter(rental_start_date) AS rental_quarter,
           strftime(rental_start_date, '%a') AS rental_day_of_week,
           CASE WHEN dayofweek(rental_start_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS rental_day_type,
           CASE WHEN month(rental_start_date) IN (6, 7, 8) THEN 'Summer Peak'
                WHEN month(rental_start_date) IN (5, 9) THEN 'Shoulder Season'
                WHEN month(rental_start_date) IN (12, 1) THEN 'Winter Holiday'
                ELSE 'Regular Season' END AS seasonal_period
    FROM ra
)
SELECT * FROM rav
