SELECT 'materials' AS table_name, id, 'name' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS length FROM materials WHERE name IS NULL
UNION ALL
SELECT 'materials' AS table_name, id, 'price' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS length FROM materials WHERE price IS NULL
UNION ALL
SELECT 'customers' AS table_name, id, 'name' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS length FROM customers WHERE name IS NULL
UNION ALL
SELECT 'customers' AS table_name, id, 'phone' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS length FROM customers WHERE phone IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, id, 'order_number' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS length FROM shop_orders WHERE order_number IS NULL
UNION ALL
SELECT 'order_items' AS table_name, id, 'order_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS length FROM order_items WHERE order_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, id, 'quantity' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS length FROM order_items WHERE quantity IS NULL
UNION ALL
SELECT 'staff_users' AS table_name, id, 'email' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS length FROM staff_users WHERE email IS NULL
UNION ALL
SELECT 'materials', id, 'name', 'too_long', CAST(length(name) AS INTEGER) FROM materials WHERE length(name) > 100
UNION ALL
SELECT 'materials', id, 'category', 'too_long', CAST(length(category) AS INTEGER) FROM materials WHERE length(category) > 50
UNION ALL
SELECT 'materials', id, 'unit', 'too_long', CAST(length(unit) AS INTEGER) FROM materials WHERE length(unit) > 20
UNION ALL
SELECT 'customers', id, 'name', 'too_long', CAST(length(name) AS INTEGER) FROM customers WHERE length(name) > 100
UNION ALL
SELECT 'customers', id, 'phone', 'too_long', CAST(length(phone) AS INTEGER) FROM customers WHERE length(phone) > 15
UNION ALL
SELECT 'customers', id, 'email', 'too_long', CAST(length(email) AS INTEGER) FROM customers WHERE length(email) > 100
UNION ALL
SELECT 'shop_orders', id, 'customer_name', 'too_long', CAST(length(customer_name) AS INTEGER) FROM shop_orders WHERE length(customer_name) > 100
UNION ALL
SELECT 'shop_orders', id, 'customer_phone', 'too_long', CAST(length(customer_phone) AS INTEGER) FROM shop_orders WHERE length(customer_phone) > 15
UNION ALL
SELECT 'shop_orders', id, 'payment_method', 'too_long', CAST(length(payment_method) AS INTEGER) FROM shop_orders WHERE length(payment_method) > 30
UNION ALL
SELECT 'shop_orders', id, 'status', 'too_long', CAST(length(status) AS INTEGER) FROM shop_orders WHERE length(status) > 20
UNION ALL
SELECT 'order_items', id, 'material_name', 'too_long', CAST(length(material_name) AS INTEGER) FROM order_items WHERE length(material_name) > 100
UNION ALL
SELECT 'order_items', id, 'unit', 'too_long', CAST(length(unit) AS INTEGER) FROM order_items WHERE length(unit) > 20
UNION ALL
SELECT 'staff_users', id, 'email', 'too_long', CAST(length(email) AS INTEGER) FROM staff_users WHERE length(email) > 120
