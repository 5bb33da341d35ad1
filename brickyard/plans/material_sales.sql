WITH sold AS (
  SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, m.category, i.material_id, i.order_id,
         i.quantity, i.quantity * coalesce(i.price, 0) AS amount
  FROM order_items i
  JOIN shop_orders o ON o.id = i.order_id
  LEFT JOIN materials m ON m.id = i.material_id
  WHERE o.status IS NOT NULL AND o.status NOT IN ('cancelled', 'rejected') AND o.created_at IS NOT NULL
), grouped AS (
  SELECT 'material' AS level, month, category, material_id, sum(quantity) AS quantity, sum(amount) AS sales,
         count(DISTINCT order_id) AS orders FROM sold GROUP BY month, category, material_id
  UNION ALL
  SELECT 'category', month, category, NULL, sum(quantity), sum(amount), count(DISTINCT order_id)
  FROM sold GROUP BY month, category
  UNION ALL
  SELECT 'month', month, NULL, NULL, sum(quantity), sum(amount), count(DISTINCT order_id) FROM sold GROUP BY month
  UNION ALL
  SELECT 'total', NULL, NULL, NULL, sum(quantity), sum(amount), count(DISTINCT order_id) FROM sold HAVING count(*) > 0
)
SELECT level, month, category, material_id, CAST(quantity AS BIGINT) AS quantity, sales, orders,
       rank() OVER (PARTITION BY level, CASE WHEN level IN ('material', 'category') THEN month END,
                    CASE WHEN level = 'material' THEN category END ORDER BY sales DESC) AS rank
FROM grouped
