WITH spend AS (
  SELECT customer_id, count(*) AS n, sum(total_amount) AS s
  FROM shop_orders
  WHERE status IS NOT NULL AND status NOT IN ('cancelled', 'rejected') AND customer_id IS NOT NULL
  GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY c.created_at DESC NULLS FIRST, c.id DESC) AS INTEGER) AS pos,
       c.id, c.name, c.phone, c.email, c.address, c.lat, c.lng,
       CASE WHEN c.created_at IS NULL THEN 'None'
            WHEN microsecond(c.created_at) % 1000000 = 0 THEN strftime(c.created_at, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(c.created_at, '%Y-%m-%d %H:%M:%S.%f') END AS created_at,
       CAST(coalesce(s.n, 0) AS BIGINT) AS order_count,
       coalesce(CAST(s.s AS DOUBLE), 0.0) AS total_spent
FROM customers c LEFT JOIN spend s ON s.customer_id = c.id
