WITH sums AS (
  SELECT order_id, sum(quantity * coalesce(price, 0)) AS s, count(*) AS n FROM order_items GROUP BY order_id
), t AS (
  SELECT o.id, o.order_number, o.total_amount, CAST(coalesce(s.s, 0) AS DECIMAL(38, 2)) AS line_total,
         CAST(coalesce(s.n, 0) AS BIGINT) AS lines
  FROM shop_orders o LEFT JOIN sums s ON s.order_id = o.id
)
SELECT id, order_number, total_amount, line_total, lines,
       CAST(total_amount - line_total AS DECIMAL(38, 2)) AS difference
FROM t
WHERE total_amount IS NULL OR total_amount <> line_total
