WITH pieces AS (
  SELECT order_id, id,
         material_name || '|' || CAST(quantity AS VARCHAR) || '|' || unit || '|' || CAST(price AS VARCHAR) AS piece
  FROM order_items
  WHERE material_name IS NOT NULL AND quantity IS NOT NULL AND unit IS NOT NULL AND price IS NOT NULL
), packed AS (
  SELECT order_id, string_agg(piece, ';;' ORDER BY id) AS items_raw FROM pieces GROUP BY order_id
)
SELECT o.id, p.items_raw FROM shop_orders o LEFT JOIN packed p ON p.order_id = o.id
