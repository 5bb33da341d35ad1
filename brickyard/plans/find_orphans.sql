SELECT DISTINCT 'shop_orders.customer_id' AS child, c.id AS row_id, CAST(c.customer_id AS VARCHAR) AS key_value FROM shop_orders c WHERE TRUE AND c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.id = c.customer_id)
UNION ALL
SELECT DISTINCT 'order_items.order_id' AS child, c.id AS row_id, CAST(c.order_id AS VARCHAR) AS key_value FROM order_items c WHERE TRUE AND c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.id = c.order_id)
UNION ALL
SELECT DISTINCT 'order_items.material_id' AS child, c.id AS row_id, CAST(c.material_id AS VARCHAR) AS key_value FROM order_items c WHERE TRUE AND c.material_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM materials p WHERE p.id = c.material_id)
UNION ALL
SELECT DISTINCT 'order_events.order_id' AS child, c.seq AS row_id, CAST(c.order_id AS VARCHAR) AS key_value FROM order_events c WHERE kind = 'status' AND c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.id = c.order_id)
UNION ALL
SELECT DISTINCT 'order_events.order_number' AS child, c.seq AS row_id, CAST(c.order_number AS VARCHAR) AS key_value FROM order_events c WHERE kind IN ('keypress', 'call_status') AND c.order_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_number = c.order_number)
UNION ALL
SELECT DISTINCT 'profile_edits.customer_id' AS child, c.seq AS row_id, CAST(c.customer_id AS VARCHAR) AS key_value FROM profile_edits c WHERE TRUE AND c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.id = c.customer_id)
UNION ALL
SELECT DISTINCT 'material_changes.material_id' AS child, c.seq AS row_id, CAST(c.material_id AS VARCHAR) AS key_value FROM material_changes c WHERE action IN ('edit', 'hide') AND c.material_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM materials p WHERE p.id = c.material_id)
UNION ALL
SELECT DISTINCT 'staff_events.staff_id' AS child, c.seq AS row_id, CAST(c.staff_id AS VARCHAR) AS key_value FROM staff_events c WHERE kind IN ('approve', 'revoke', 'delete') AND c.staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff_users p WHERE p.id = c.staff_id)
