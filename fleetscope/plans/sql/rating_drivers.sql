-- Low and high rating shares by vehicle type, trip type, channel, lateness and damage.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
done AS (
    SELECT *, CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2)) AS total FROM cur WHERE rental_status = 'Completed'
),
r AS (
    SELECT d.customer_rating, v.vehicle_type,
           CASE WHEN d.pickup_location_id = d.dropoff_location_id THEN 'Round Trip'
                WHEN p.city = o.city THEN 'Local One-Way'
                WHEN p.state = o.state THEN 'In-State One-Way'
                ELSE 'Interstate One-Way' END AS trip_type,
           d.reservation_channel,
           CAST(coalesce(d.actual_return_date > d.rental_end_date, false) AS VARCHAR) AS is_late_return,
           CAST(d.damage_fees > 0 AS VARCHAR) AS has_damage
    FROM done d
    LEFT JOIN vehicles v ON d.vehicle_id = v.vehicle_id
    LEFT JOIN locations p ON d.pickup_location_id = p.location_id
    LEFT JOIN locations o ON d.dropoff_location_id = o.location_id
    WHERE d.customer_rating IS NOT NULL
),
l AS (
    SELECT 'vehicle_type' AS dimension, vehicle_type AS value, customer_rating FROM r
    UNION ALL SELECT 'trip_type', trip_type, customer_rating FROM r
    UNION ALL SELECT 'reservation_channel', reservation_channel, customer_rating FROM r
    UNION ALL SELECT 'is_late_return', is_late_return, customer_rating FROM r
    UNION ALL SELECT 'has_damage', has_damage, customer_rating FROM r
),
g AS (
    SELECT dimension, value, count(*) AS rated,
           count(*) FILTER (WHERE customer_rating <= 2) AS low, count(*) FILTER (WHERE customer_rating >= 4) AS high
    FROM l GROUP BY 1, 2
)
SELECT dimension, value, rated, CASE WHEN (rated) = 0 OR (rated) IS NULL THEN NULL ELSE CAST((2000 * (low) + (rated)) // (2 * (rated)) AS DECIMAL(18,0)) * 0.1 END AS low_percent, CASE WHEN (rated) = 0 OR (rated) IS NULL THEN NULL ELSE CAST((2000 * (high) + (rated)) // (2 * (rated)) AS DECIMAL(18,0)) * 0.1 END AS high_percent FROM g
