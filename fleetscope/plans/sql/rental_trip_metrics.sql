-- Trip type, hour-boundary durations, lateness and unit revenue per current rental.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
r AS (
    SELECT c.*, CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2)) AS total,
           p.city AS pc, p.state AS ps, d.city AS dc, d.state AS ds,
           date_diff('hour', c.rental_start_date, c.actual_return_date) AS hrs
    FROM cur c
    LEFT JOIN locations p ON c.pickup_location_id = p.location_id
    LEFT JOIN locations d ON c.dropoff_location_id = d.location_id
)
SELECT rental_id,
       CASE WHEN pickup_location_id = dropoff_location_id THEN 'Round Trip'
            WHEN pc = dc THEN 'Local One-Way'
            WHEN ps = ds THEN 'In-State One-Way'
            ELSE 'Interstate One-Way' END AS trip_type,
       hrs AS actual_rental_hours,
       date_diff('hour', rental_end_date, actual_return_date) AS late_hours,
       coalesce(actual_return_date > rental_end_date, false) AS is_late_return,
       CASE WHEN (miles_driven) = 0 OR (miles_driven) IS NULL OR (CAST(total * 100 AS BIGINT)) IS NULL THEN NULL ELSE sign(CAST(total * 100 AS BIGINT)) * sign(miles_driven) * CAST((2 * abs(CAST(total * 100 AS BIGINT)) + abs(miles_driven)) // (2 * abs(miles_driven)) AS DECIMAL(18,0)) * 0.01 END AS revenue_per_mile,
       CASE WHEN (hrs) = 0 OR (hrs) IS NULL OR (CAST(total * 100 AS BIGINT)) IS NULL THEN NULL ELSE sign(CAST(total * 100 AS BIGINT)) * sign(hrs) * CAST((2 * abs(CAST(total * 100 AS BIGINT)) + abs(hrs)) // (2 * abs(hrs)) AS DECIMAL(18,0)) * 0.01 END AS revenue_per_hour
FROM r
