-- Sample Pearson correlation of the rating with trip and charge measures over completed rentals.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
r AS (
    SELECT CAST(customer_rating AS DOUBLE) AS y,
           CAST(miles_driven AS DOUBLE) AS miles_driven,
           CAST(date_diff('hour', rental_start_date, actual_return_date) AS DOUBLE) AS actual_rental_hours,
           CAST(date_diff('hour', rental_end_date, actual_return_date) AS DOUBLE) AS late_hours,
           CAST(CAST(base_rate + mileage_charges + equipment_charges + fuel_charges + late_fees + damage_fees AS DECIMAL(10,2)) AS DOUBLE) AS total_amount,
           CAST(late_fees AS DOUBLE) AS late_fees, CAST(damage_fees AS DOUBLE) AS damage_fees
    FROM cur WHERE rental_status = 'Completed'
),
l AS (
    SELECT 'miles_driven' AS measure, miles_driven AS x, y FROM r
    UNION ALL SELECT 'actual_rental_hours', actual_rental_hours, y FROM r
    UNION ALL SELECT 'late_hours', late_hours, y FROM r
    UNION ALL SELECT 'total_amount', total_amount, y FROM r
    UNION ALL SELECT 'late_fees', late_fees, y FROM r
    UNION ALL SELECT 'damage_fees', damage_fees, y FROM r
),
g AS (
    SELECT measure, count(*) AS pairs, covar_samp(x, y) AS c, stddev_samp(x) AS sx, stddev_samp(y) AS sy
    FROM l WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY measure
)
SELECT measure, pairs,
       CASE WHEN pairs < 2 OR sx = 0 OR sy = 0 OR sx IS NULL OR sy IS NULL THEN NULL ELSE c / (sx * sy) END AS correlation
FROM g
