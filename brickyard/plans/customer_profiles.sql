WITH ranked AS (
  SELECT id, order_number, status, payment_method, created_at, total_amount, customer_phone,
         row_number() OVER (PARTITION BY customer_phone
                            ORDER BY created_at DESC NULLS FIRST, id DESC) AS rk
  FROM shop_orders WHERE customer_phone IS NOT NULL
), lines AS (
  SELECT order_id,
         list({'name': material_name, 'qty': quantity, 'unit': unit, 'price': price} ORDER BY id) AS items
  FROM order_items GROUP BY order_id
)
SELECT c.id AS customer_id, CAST(r.rk AS INTEGER) AS rank, r.id AS order_id, r.order_number, r.status,
       r.payment_method, r.created_at,
       CASE WHEN r.id IS NOT NULL THEN CAST(coalesce(r.total_amount, 0) AS DOUBLE) END AS total_amount,
       CASE WHEN r.id IS NOT NULL THEN coalesce(l.items, []) END AS items
FROM customers c
LEFT JOIN (SELECT * FROM ranked WHERE rk <= 30) r ON r.customer_phone = c.phone
LEFT JOIN lines l ON l.order_id = r.id
