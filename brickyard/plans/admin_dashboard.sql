WITH o AS (
  SELECT count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('cancelled', 'rejected')) AS total_orders,
         CAST(coalesce(sum(total_amount) FILTER (WHERE status IS NOT NULL AND status NOT IN ('cancelled', 'rejected')), 0) AS DOUBLE) AS revenue,
         count(*) FILTER (WHERE status = 'pending') AS pending_orders
  FROM shop_orders
), days AS (
  SELECT strftime(CAST(created_at AS DATE), '%Y-%m-%d') AS date,
         CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS revenue, CAST(count(*) AS BIGINT) AS orders
  FROM shop_orders
  WHERE status IS NOT NULL AND status NOT IN ('cancelled', 'rejected')
    AND created_at >= TIMESTAMP '2025-12-23 12:00:00'
  GROUP BY 1
), chart AS (
  SELECT coalesce(list({'date': date, 'revenue': revenue, 'orders': orders} ORDER BY date), []) AS chart FROM days
), c AS (SELECT count(*) AS total_customers FROM customers),
m AS (
  SELECT count(*) FILTER (WHERE active = 1) AS total_materials,
         count(*) FILTER (WHERE active = 1 AND stock < 50) AS low_stock
  FROM materials
)
SELECT CAST(total_orders AS BIGINT) AS total_orders, revenue, CAST(total_customers AS BIGINT) AS total_customers,
       CAST(total_materials AS BIGINT) AS total_materials, CAST(pending_orders AS BIGINT) AS pending_orders,
       CAST(low_stock AS BIGINT) AS low_stock, chart
FROM o, chart, c, m
