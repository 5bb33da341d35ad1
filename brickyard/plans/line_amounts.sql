WITH a AS (
  SELECT id, CAST(floor(CAST(coalesce(quantity, 0) AS DECIMAL(10, 0)) * coalesce(price, 0) + 0.5) AS BIGINT) AS amount
  FROM order_items
), t AS (SELECT id, amount, CAST(abs(amount) AS VARCHAR) AS digits FROM a)
SELECT id, amount,
       'Rs ' || CASE WHEN amount < 0 THEN '-' ELSE '' END ||
       CASE WHEN length(digits) <= 3 THEN digits
            ELSE reverse(rtrim(regexp_replace(reverse(left(digits, length(digits) - 3)), '(\d\d)', '\1,', 'g'), ','))
                 || ',' || right(digits, 3) END AS amount_text
FROM t
