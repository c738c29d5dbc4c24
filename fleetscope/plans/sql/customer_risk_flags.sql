-- Trailing-year rentals with a late fee or a damage fee, per customer.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
r AS (
    SELECT customer_id, count(*) FILTER (WHERE late_fees > 0) AS late, count(*) FILTER (WHERE damage_fees > 0) AS dmg
    FROM cur WHERE rental_start_date >= TIMESTAMP '2024-06-15 00:00:00' GROUP BY customer_id
)
SELECT c.customer_id,
       coalesce(r.late, 0) AS late_returns_12mo,
       coalesce(r.dmg, 0) AS damage_incidents_12mo,
       coalesce(r.late, 0) > 0 AS has_late_returns,
       coalesce(r.dmg, 0) > 0 AS has_damage_incidents
FROM customers c LEFT JOIN r ON c.customer_id = r.customer_id
