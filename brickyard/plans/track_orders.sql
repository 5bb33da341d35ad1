WITH l AS (
  SELECT DISTINCT seq, order_number, phone FROM order_lookups
), k AS (
  SELECT seq,
         upper(regexp_replace(CASE WHEN order_number IS NULL OR order_number = '' THEN '__' ELSE order_number END,
               '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS num,
         regexp_replace(CASE WHEN phone IS NULL OR phone = '' THEN '__' ELSE phone END,
               '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ph
  FROM l
), m AS (
  SELECT k.seq, o.id, o.order_number, o.status, o.total_amount, o.created_at,
         row_number() OVER (PARTITION BY k.seq ORDER BY o.created_at DESC NULLS FIRST, o.id DESC) AS rk
  FROM k JOIN shop_orders o ON o.order_number = k.num OR o.customer_phone = k.ph
), lines AS (
  SELECT order_id,
         list({'name': material_name, 'qty': quantity, 'unit': unit, 'price': price} ORDER BY id) AS items
  FROM order_items GROUP BY order_id
)
SELECT m.seq, CAST(m.rk AS INTEGER) AS rank, m.id AS order_id, m.order_number, m.status, m.total_amount,
       m.created_at, coalesce(lines.items, []) AS items
FROM m LEFT JOIN lines ON lines.order_id = m.id
WHERE m.rk <= 10
