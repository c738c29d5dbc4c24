-- Current rentals whose salted md5 bucket is below 60.
WITH cur AS (SELECT DISTINCT rental_id FROM rentals),
b AS (
    SELECT rental_id,
           CAST(CAST(('0x' || substr(md5(rental_id || ':7000'), 1, 15)) AS BIGINT) % 100 AS INTEGER) AS bucket
    FROM cur
)
SELECT rental_id, bucket FROM b WHERE bucket < 60
