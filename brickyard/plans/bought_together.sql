WITH lines AS (
  SELECT DISTINCT order_id, material_id FROM order_items WHERE material_id IS NOT NULL
), ordered AS (
  SELECT material_id, count(*) AS orders FROM lines GROUP BY material_id
), pairs AS (
  SELECT a.material_id AS material_a, b.material_id AS material_b, count(*) AS orders_both
  FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.material_id < b.material_id
  GROUP BY ALL
)
SELECT material_a, material_b, orders_both, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_both AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM lines)
         / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN ordered a ON a.material_id = material_a JOIN ordered b ON b.material_id = material_b
