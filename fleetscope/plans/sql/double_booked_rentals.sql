-- Rentals whose vehicle another rental holds at the same time, found by comparing all rentals of a vehicle.
WITH c AS (
    SELECT rental_id, vehicle_id, rental_start_date, coalesce(actual_return_date, rental_end_date) AS until, rental_status FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
h AS (SELECT * FROM c WHERE lower(trim(rental_status)) <> 'cancelled' AND until > rental_start_date)
SELECT a.rental_id, a.vehicle_id, a.rental_start_date, count(*) AS overlapping_rentals
FROM h a JOIN h b ON a.vehicle_id = b.vehicle_id AND a.rental_id <> b.rental_id AND a.rental_start_date < b.until AND b.rental_start_date < a.until
GROUP BY ALL
