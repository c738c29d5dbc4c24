-- The first page of 100 current rentals in id order.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
p AS (SELECT row_number() OVER (ORDER BY rental_id COLLATE C) AS position, * FROM cur)
SELECT * FROM p WHERE position <= 100
