-- Dense numbering of current rentals by start time, then id.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
)
SELECT rental_id, rental_start_date,
       row_number() OVER (ORDER BY rental_start_date, rental_id COLLATE C) AS rental_number
FROM cur
