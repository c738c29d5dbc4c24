-- Service clocks, status, age and miles per year owned per vehicle.
SELECT vehicle_id,
       next_maintenance_due_mileage - mileage AS miles_to_next_maintenance,
       date_diff('day', last_maintenance_date, DATE '2025-06-15') AS days_since_maintenance,
       CASE WHEN next_maintenance_due_mileage - mileage <= 0 THEN 'Overdue'
            WHEN next_maintenance_due_mileage - mileage <= 500 THEN 'Due Soon'
            WHEN next_maintenance_due_mileage - mileage <= 1500 THEN 'Upcoming'
            ELSE 'Current' END AS maintenance_status,
       2025 - year AS vehicle_age_years,
       CASE WHEN 2025 - year(acquisition_date) = 0 OR mileage IS NULL OR acquisition_date IS NULL THEN NULL
            ELSE sign(mileage) * sign(2025 - year(acquisition_date))
                 * ((2 * abs(mileage) + abs(2025 - year(acquisition_date))) // (2 * abs(2025 - year(acquisition_date)))) END
           AS avg_miles_per_year
FROM vehicles
