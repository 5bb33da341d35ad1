WITH d AS (
  SELECT id, phone, name, regexp_replace(phone, '[^\p{Nd}]', '', 'g') AS digits,
         regexp_replace(phone, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS trimmed
  FROM customers
), dialed AS (
  SELECT id, phone, name,
         CASE WHEN length(digits) = 12 AND starts_with(digits, '91') THEN '+' || digits
              WHEN length(digits) = 10 THEN '+91' || digits
              WHEN starts_with(trimmed, '+') THEN trimmed
              ELSE phone END AS dial
  FROM d
), groups AS (
  SELECT dial, count(*) AS group_size, min(id) AS keep_id FROM dialed
  GROUP BY dial HAVING count(DISTINCT phone) > 1
)
SELECT g.dial, d.id, d.phone, d.name, CAST(g.group_size AS BIGINT) AS group_size, g.keep_id
FROM dialed d JOIN groups g ON g.dial = d.dial
