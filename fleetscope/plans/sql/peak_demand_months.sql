-- Months of the year ranked by mean completed rentals relative to the overall monthly mean.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
ym AS (
    SELECT year(rental_start_date) AS y, month(rental_start_date) AS month, count(*) AS n
    FROM cur WHERE rental_status = 'Completed' AND rental_start_date < TIMESTAMP '2025-06-01 00:00:00'
    GROUP BY 1, 2
),
bm AS (SELECT month, count(*) AS observed_months, avg(n) AS avg_rentals FROM ym GROUP BY month),
o AS (SELECT avg(n) AS overall FROM ym)
SELECT month, strftime(make_date(2000, month, 1), '%b') AS month_name, observed_months, avg_rentals,
       avg_rentals / overall AS demand_index,
       row_number() OVER (ORDER BY avg_rentals / overall DESC, month) AS rank
FROM bm, o
