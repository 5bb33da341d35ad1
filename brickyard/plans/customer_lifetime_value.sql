WITH monthly AS (
  SELECT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
         SUM(COALESCE(total_amount, 0)) AS spend
  FROM shop_orders
  WHERE status IS NOT NULL AND status NOT IN ('cancelled', 'rejected')
    AND created_at IS NOT NULL AND customer_id IN (SELECT id FROM customers)
  GROUP BY 1, 2
), started AS (
  SELECT customer_id, MIN(month) AS cohort_month FROM monthly GROUP BY 1
), placed AS (
  SELECT customer_id, cohort_month, spend,
         CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since
  FROM monthly JOIN started USING (customer_id)
), cohorts AS (
  SELECT a.cohort_month, a.months_since, SUM(b.spend) AS spent
  FROM (SELECT DISTINCT cohort_month, months_since FROM placed) a
  JOIN placed b ON b.cohort_month = a.cohort_month AND b.months_since <= a.months_since
  GROUP BY 1, 2
), sizes AS (
  SELECT cohort_month, COUNT(*) AS customers FROM started GROUP BY 1
)
SELECT p.customer_id, p.cohort_month, p.months_since, CAST(p.spend AS DECIMAL(20,2)) AS spend,
       CAST(SUM(p.spend) OVER (PARTITION BY p.customer_id ORDER BY p.months_since)
            AS DECIMAL(20,2)) AS cumulative_spend,
       s.customers AS cohort_customers, CAST(c.spent AS DECIMAL(20,2)) AS cohort_cumulative_spend
FROM placed p JOIN sizes s USING (cohort_month) JOIN cohorts c USING (cohort_month, months_since)
