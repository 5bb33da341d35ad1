SELECT 'materials' AS table_name, 'name' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violations FROM materials
UNION ALL
SELECT 'materials' AS table_name, 'price' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS violations FROM materials
UNION ALL
SELECT 'materials', 'name', 'too_long', CAST(count(*) FILTER (WHERE length(name) > 100) AS BIGINT) FROM materials
UNION ALL
SELECT 'materials', 'category', 'too_long', CAST(count(*) FILTER (WHERE length(category) > 50) AS BIGINT) FROM materials
UNION ALL
SELECT 'materials', 'unit', 'too_long', CAST(count(*) FILTER (WHERE length(unit) > 20) AS BIGINT) FROM materials
UNION ALL
SELECT 'materials', 'id', 'duplicate', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM materials WHERE id IS NOT NULL GROUP BY id) AS g
UNION ALL
SELECT 'customers' AS table_name, 'name' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'phone' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE phone IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers', 'name', 'too_long', CAST(count(*) FILTER (WHERE length(name) > 100) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'phone', 'too_long', CAST(count(*) FILTER (WHERE length(phone) > 15) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'email', 'too_long', CAST(count(*) FILTER (WHERE length(email) > 100) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'email', 'bad_email', CAST(count(*) FILTER (WHERE email IS NOT NULL AND email <> '' AND (NOT contains(email, '@') OR NOT contains(email, '.'))) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'id', 'duplicate', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM customers WHERE id IS NOT NULL GROUP BY id) AS g
UNION ALL
SELECT 'customers', 'phone', 'duplicate', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM customers WHERE phone IS NOT NULL GROUP BY phone) AS g
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_number' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE order_number IS NULL) AS BIGINT) AS violations FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'customer_name', 'too_long', CAST(count(*) FILTER (WHERE length(customer_name) > 100) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'customer_phone', 'too_long', CAST(count(*) FILTER (WHERE length(customer_phone) > 15) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'payment_method', 'too_long', CAST(count(*) FILTER (WHERE length(payment_method) > 30) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'status', 'too_long', CAST(count(*) FILTER (WHERE length(status) > 20) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'id', 'duplicate', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM shop_orders WHERE id IS NOT NULL GROUP BY id) AS g
UNION ALL
SELECT 'shop_orders', 'order_number', 'duplicate', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM shop_orders WHERE order_number IS NOT NULL GROUP BY order_number) AS g
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'quantity' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS violations FROM order_items
UNION ALL
SELECT 'order_items', 'material_name', 'too_long', CAST(count(*) FILTER (WHERE length(material_name) > 100) AS BIGINT) FROM order_items
UNION ALL
SELECT 'order_items', 'unit', 'too_long', CAST(count(*) FILTER (WHERE length(unit) > 20) AS BIGINT) FROM order_items
UNION ALL
SELECT 'order_items', 'id', 'duplicate', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM order_items WHERE id IS NOT NULL GROUP BY id) AS g
UNION ALL
SELECT 'staff_users' AS table_name, 'email' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS violations FROM staff_users
UNION ALL
SELECT 'staff_users', 'email', 'too_long', CAST(count(*) FILTER (WHERE length(email) > 120) AS BIGINT) FROM staff_users
UNION ALL
SELECT 'staff_users', 'email', 'bad_email', CAST(count(*) FILTER (WHERE email IS NOT NULL AND email <> '' AND (NOT contains(email, '@') OR NOT contains(email, '.'))) AS BIGINT) FROM staff_users
UNION ALL
SELECT 'staff_users', 'id', 'duplicate', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM staff_users WHERE id IS NOT NULL GROUP BY id) AS g
UNION ALL
SELECT 'staff_users', 'email', 'duplicate', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM staff_users WHERE email IS NOT NULL GROUP BY email) AS g
UNION ALL
SELECT 'shop_orders', 'customer_id', 'orphan', CAST(count(*) AS BIGINT) FROM shop_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.id = c.customer_id)
UNION ALL
SELECT 'order_items', 'order_id', 'orphan', CAST(count(*) AS BIGINT) FROM order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.id = c.order_id)
UNION ALL
SELECT 'order_items', 'material_id', 'orphan', CAST(count(*) AS BIGINT) FROM order_items c WHERE c.material_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM materials p WHERE p.id = c.material_id)
