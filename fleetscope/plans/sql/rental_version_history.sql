-- Every version of each rental with its number and the time until which it was valid.
WITH d AS (SELECT DISTINCT * FROM rentals)
SELECT *, row_number() OVER w AS version, lead(updated_date) OVER w AS valid_to, lead(updated_date) OVER w IS NULL AS is_current
FROM d WINDOW w AS (PARTITION BY rental_id ORDER BY updated_date)
