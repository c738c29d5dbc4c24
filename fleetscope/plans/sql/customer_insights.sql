-- One row per customer: profile, tenure, lifetime and trailing-year figures, preferences, segments and risk.
WITH cur AS (
    SELECT * FROM rentals
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) = 1
),
r AS (
    SELECT c.*, CAST(c.base_rate + c.mileage_charges + c.equipment_charges + c.fuel_charges + c.late_fees + c.damage_fees AS DECIMAL(10,2)) AS total, v.vehicle_type
    FROM cur c LEFT JOIN vehicles v ON c.vehicle_id = v.vehicle_id
    WHERE c.rental_start_date >= TIMESTAMP '2024-06-15 00:00:00'
),
agg AS (
    SELECT customer_id, count(*) AS n, sum(total) AS revenue, sum(miles_driven) AS miles, avg(customer_rating) AS rating,
           count(*) FILTER (WHERE late_fees > 0) AS late, count(*) FILTER (WHERE damage_fees > 0) AS dmg
    FROM r GROUP BY customer_id
),
types AS (
    SELECT customer_id, vehicle_type AS v FROM (
        SELECT customer_id, vehicle_type,
               row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, vehicle_type COLLATE C) AS k
        FROM r WHERE vehicle_type IS NOT NULL GROUP BY customer_id, vehicle_type) WHERE k = 1
),
channels AS (
    SELECT customer_id, reservation_channel AS ch FROM (
        SELECT customer_id, reservation_channel,
               row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, reservation_channel COLLATE C) AS k
        FROM r WHERE reservation_channel IS NOT NULL GROUP BY customer_id, reservation_channel) WHERE k = 1
)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email, c.customer_tier, c.customer_since,
       2025 - year(c.customer_since) AS years_as_customer,
       c.total_rentals AS lifetime_rentals, c.total_spent AS lifetime_spent, c.credit_score_range,
       coalesce(a.n, 0) AS rentals_12mo,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(20,2)) AS revenue_12mo,
       coalesce(a.miles, 0) AS miles_driven_12mo,
       coalesce(a.rating, 0.0) AS avg_rating_given,
       coalesce(t.v, 'None') AS preferred_vehicle_type,
       coalesce(ch.ch, 'None') AS preferred_reservation_channel,
       CASE WHEN (c.total_rentals) = 0 OR (c.total_rentals) IS NULL OR (CAST(c.total_spent * 100 AS BIGINT)) IS NULL THEN NULL ELSE sign(CAST(c.total_spent * 100 AS BIGINT)) * sign(c.total_rentals) * CAST((2 * abs(CAST(c.total_spent * 100 AS BIGINT)) + abs(c.total_rentals)) // (2 * abs(c.total_rentals)) AS DECIMAL(18,0)) * 0.01 END AS avg_revenue_per_rental,
       CASE WHEN (coalesce(a.n, 0)) = 0 OR (coalesce(a.n, 0)) IS NULL OR (CAST(coalesce(a.revenue, 0) * 100 AS BIGINT)) IS NULL THEN NULL ELSE sign(CAST(coalesce(a.revenue, 0) * 100 AS BIGINT)) * sign(coalesce(a.n, 0)) * CAST((2 * abs(CAST(coalesce(a.revenue, 0) * 100 AS BIGINT)) + abs(coalesce(a.n, 0))) // (2 * abs(coalesce(a.n, 0))) AS DECIMAL(18,0)) * 0.01 END AS avg_revenue_per_rental_12mo,
       CASE WHEN c.total_rentals = 0 THEN 'Inactive' WHEN c.total_rentals = 1 THEN 'One-Time'
            WHEN c.total_rentals <= 5 THEN 'Occasional' WHEN c.total_rentals <= 15 THEN 'Regular'
            ELSE 'Frequent' END AS rental_frequency_segment,
       CASE WHEN c.total_spent < 100 THEN 'Low Value' WHEN c.total_spent < 500 THEN 'Medium Value'
            WHEN c.total_spent < 2000 THEN 'High Value' ELSE 'Premium Value' END AS lifetime_value_segment,
       CASE WHEN coalesce(a.n, 0) = 0 THEN 'Dormant' WHEN a.n <= 2 THEN 'Low Activity'
            WHEN a.n <= 6 THEN 'Moderate Activity' ELSE 'High Activity' END AS recent_activity_level,
       coalesce(a.late, 0) > 0 AS has_late_returns,
       coalesce(a.dmg, 0) > 0 AS has_damage_incidents,
       coalesce(a.late, 0) AS late_returns_12mo,
       coalesce(a.dmg, 0) AS damage_incidents_12mo
FROM customers c
LEFT JOIN agg a ON c.customer_id = a.customer_id
LEFT JOIN types t ON c.customer_id = t.customer_id
LEFT JOIN channels ch ON c.customer_id = ch.customer_id
