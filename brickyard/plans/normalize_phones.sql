WITH d AS (
  SELECT id, phone, regexp_replace(phone, '[^\p{Nd}]', '', 'g') AS digits,
         regexp_replace(phone, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS trimmed
  FROM customers
)
SELECT id, phone,
       CASE WHEN length(digits) = 12 AND starts_with(digits, '91') THEN '+' || digits
            WHEN length(digits) = 10 THEN '+91' || digits
            WHEN starts_with(trimmed, '+') THEN trimmed
            ELSE phone END AS dial
FROM d
