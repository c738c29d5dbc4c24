-- Distance and duration bands, calendar parts and season per current rental.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
r AS (SELECT *, date_diff('hour', rental_start_date, actual_return_date) AS hrs FROM cur)
SELECT rental_id,
       CASE WHEN miles_driven = 0 THEN 'No Miles'
            WHEN miles_driven <= 50 THEN 'Short Distance (≤50 mi)'
            WHEN miles_driven <= 200 THEN 'Medium Distance (51-200 mi)'
            WHEN miles_driven <= 500 THEN 'Long Distance (201-500 mi)'
            ELSE 'Very Long Distance (>500 mi)' END AS distance_category,
       CASE WHEN hrs <= 24 THEN 'Same Day' WHEN hrs <= 72 THEN '2-3 Days'
            WHEN hrs <= 168 THEN '4-7 Days' ELSE 'Extended (>1 week)' END AS duration_category,
       year(rental_start_date) AS rental_year,
       month(rental_start_date) AS rental_month,
       strftime(rental_start_date, '%b') AS rental_month_name,
       quarter(rental_start_date) AS rental_quarter,
       strftime(rental_start_date, '%a') AS rental_day_of_week,
       CASE WHEN dayofweek(rental_start_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS rental_day_type,
       CASE WHEN month(rental_start_date) IN (6, 7, 8) THEN 'Summer Peak'
            WHEN month(rental_start_date) IN (5, 9) THEN 'Shoulder Season'
            WHEN month(rental_start_date) IN (12, 1) THEN 'Winter Holiday'
            ELSE 'Regular Season' END AS seasonal_period
FROM r
