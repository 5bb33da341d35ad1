WITH a AS (
  SELECT id, status, payment_method, created_at,
         CAST(floor(CAST(coalesce(total_amount, 0) AS DECIMAL(38, 2)) + 0.5) AS BIGINT) AS whole
  FROM shop_orders
), t AS (SELECT *, CAST(abs(whole) AS VARCHAR) AS digits FROM a)
SELECT id,
       replace(CASE WHEN status IS NULL OR status = '' THEN 'pending' ELSE status END, '_', ' ') AS status_label,
       CASE WHEN payment_method = 'online' THEN 'Online Payment' ELSE 'Cash on Delivery' END AS payment_label,
       'Rs ' || CASE WHEN whole < 0 THEN '-' ELSE '' END ||
       CASE WHEN length(digits) <= 3 THEN digits
            ELSE reverse(rtrim(regexp_replace(reverse(left(digits, length(digits) - 3)), '(\d\d)', '\1,', 'g'), ','))
                 || ',' || right(digits, 3) END AS total_text,
       strftime(created_at, '%-d/%-m/%Y, %-I:%M:%S ') || lower(strftime(created_at, '%p')) AS date_label
FROM t
