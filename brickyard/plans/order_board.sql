WITH lines AS (
  SELECT order_id,
         list({'name': material_name, 'qty': quantity, 'unit': unit, 'price': price} ORDER BY id) AS items
  FROM order_items GROUP BY order_id
)
SELECT CAST(row_number() OVER (ORDER BY o.created_at DESC NULLS FIRST, o.id DESC) AS INTEGER) AS pos,
       o.id, o.order_number, o.customer_id, o.customer_name, o.customer_phone, o.delivery_address,
       o.total_amount, o.payment_method, o.status, o.notes, o.created_at, o.updated_at,
       coalesce(lines.items, []) AS items
FROM shop_orders o LEFT JOIN lines ON lines.order_id = o.id
