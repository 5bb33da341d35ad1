WITH phones AS (
  SELECT phone FROM customers UNION SELECT customer_phone FROM shop_orders
), digits AS (
  SELECT phone, regexp_replace(phone, '[^\p{Nd}]', '', 'g') AS digits,
         regexp_replace(phone, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS trimmed
  FROM phones
), dials AS (
  SELECT phone, CASE WHEN length(digits) = 12 AND starts_with(digits, '91') THEN '+' || digits
                     WHEN length(digits) = 10 THEN '+91' || digits
                     WHEN starts_with(trimmed, '+') THEN trimmed
                     ELSE phone END AS dial
  FROM digits WHERE digits <> ''
), keyed AS (
  SELECT c.*, coalesce(d.dial, 'customer ' || c.id) AS person FROM customers c LEFT JOIN dials d ON d.phone = c.phone
), persons AS (
  SELECT person, min(id) AS id, arg_min({'p': phone, 'e': email, 'c': created_at}, id) AS f,
         arg_max({'n': name, 'a': address, 'lat': lat, 'lng': lng},
                 {'known': created_at IS NOT NULL, 'at': coalesce(created_at, TIMESTAMP '1900-01-01'), 'id': id}) AS l,
         list_sort(list(id))[2:] AS merged_ids
  FROM keyed GROUP BY person
), routed AS (
  SELECT coalesce(own.id, other.id) AS id, count(*) AS orders
  FROM shop_orders o
  LEFT JOIN keyed k ON k.id = o.customer_id
  LEFT JOIN persons own ON own.person = k.person
  LEFT JOIN dials d ON d.phone = o.customer_phone
  LEFT JOIN persons other ON other.person = d.dial
  GROUP BY ALL
)
SELECT p.id, l.n AS name, f.p AS phone, f.e AS email, l.a AS address, l.lat AS lat, l.lng AS lng, f.c AS created_at,
       merged_ids, coalesce(orders, 0) AS orders
FROM persons p LEFT JOIN routed r ON r.id = p.id
