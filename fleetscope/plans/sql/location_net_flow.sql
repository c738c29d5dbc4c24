-- One-way arrivals minus departures per site and month of completed rentals.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
r AS (
    SELECT pickup_location_id, dropoff_location_id, CAST(date_trunc('month', rental_start_date) AS DATE) AS month
    FROM cur
    WHERE rental_status = 'Completed' AND dropoff_location_id IS NOT NULL AND dropoff_location_id <> pickup_location_id
),
o AS (SELECT pickup_location_id AS location_id, month, count(*) AS departures FROM r GROUP BY 1, 2),
i AS (SELECT dropoff_location_id AS location_id, month, count(*) AS arrivals FROM r GROUP BY 1, 2)
SELECT coalesce(o.location_id, i.location_id) AS location_id, coalesce(o.month, i.month) AS month,
       coalesce(o.departures, 0) AS departures, coalesce(i.arrivals, 0) AS arrivals,
       coalesce(i.arrivals, 0) - coalesce(o.departures, 0) AS net_flow
FROM o FULL OUTER JOIN i ON o.location_id = i.location_id AND o.month = i.month
