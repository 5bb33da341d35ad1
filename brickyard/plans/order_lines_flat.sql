SELECT o.id AS order_id, o.order_number, o.customer_id, o.status, o.created_at,
       i.id AS line_id, i.material_id, i.material_name, i.quantity, i.unit, i.price,
       CAST(i.quantity * i.price AS DECIMAL(21, 2)) AS amount
FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.id
