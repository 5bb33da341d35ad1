SELECT 'materials' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM materials WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, 'phone' AS column_name, CAST(phone AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM customers WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_number' AS column_name, CAST(order_number AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM shop_orders WHERE order_number IS NOT NULL GROUP BY order_number HAVING count(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM order_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'staff_users' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM staff_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'staff_users' AS table_name, 'email' AS column_name, CAST(email AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM staff_users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
