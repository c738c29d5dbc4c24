WITH rented AS (
  SELECT customer_id, rental_start_date FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY updated_date DESC) AS n FROM rentals
  ) WHERE n = 1 AND rental_status = 'Completed' AND customer_id IS NOT NULL AND rental_start_date < TIMESTAMP '2025-06-15'
), firsts AS (
  SELECT customer_id, CAST(date_trunc('month', min(rental_start_date)) AS DATE) AS cohort_month FROM rented GROUP BY customer_id
), cohorts AS (SELECT cohort_month, count(*) AS customers FROM firsts GROUP BY cohort_month
), quarters AS (
  SELECT CAST(q AS DATE) AS quarter_start FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2025-06-15', INTERVAL 3 MONTH) r(q)
), counted AS (
  SELECT cohort_month, quarter_start, customers,
         (SELECT count(DISTINCT r.customer_id) FROM rented r JOIN firsts f USING (customer_id)
          WHERE f.cohort_month = c.cohort_month AND date_trunc('quarter', r.rental_start_date) = q.quarter_start) AS active
  FROM cohorts c JOIN quarters q ON q.quarter_start > c.cohort_month
)
SELECT cohort_month, quarter_start, customers AS cohort_customers, active AS active_customers,
       CAST(((2000 * active + customers) // (2 * customers)) / 10.0 AS DECIMAL(5,1)) AS retention_percent
FROM counted
