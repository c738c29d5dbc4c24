-- Status derived from each current rental's times at the snapshot.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
)
SELECT rental_id, rental_status AS stored_status,
       CASE WHEN rental_start_date > TIMESTAMP '2025-06-15 00:00:00' THEN 'Reserved'
            WHEN rental_end_date > TIMESTAMP '2025-06-15 00:00:00' THEN 'Active'
            WHEN lower(trim(rental_status)) = 'cancelled' THEN 'Cancelled'
            ELSE 'Completed' END AS derived_status
FROM cur
