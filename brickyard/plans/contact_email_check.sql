SELECT 'customers' AS source, id, email FROM customers
WHERE email IS NOT NULL AND email <> '' AND (NOT contains(email, '@') OR NOT contains(email, '.'))
UNION ALL
SELECT 'staff_users' AS source, id, email FROM staff_users
WHERE email IS NOT NULL AND email <> '' AND (NOT contains(email, '@') OR NOT contains(email, '.'))
