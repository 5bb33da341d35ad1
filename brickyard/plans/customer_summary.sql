WITH ranked AS (
  SELECT customer_phone, total_amount, status,
         row_number() OVER (PARTITION BY customer_phone
                            ORDER BY created_at DESC NULLS FIRST, id DESC) AS rk
  FROM shop_orders WHERE customer_phone IS NOT NULL
), top AS (
  SELECT customer_phone, count(*) AS n, sum(coalesce(total_amount, 0)) AS t,
         max(CASE WHEN rk = 1 THEN coalesce(status, '') END) AS latest
  FROM ranked WHERE rk <= 30 GROUP BY customer_phone
), figures AS (
  SELECT c.id, n, CAST(coalesce(t, 0) AS DECIMAL(38, 2)) AS t, latest,
         CAST(floor(CAST(coalesce(t, 0) AS DECIMAL(38, 2)) + 0.5) AS BIGINT) AS whole
  FROM customers c LEFT JOIN top ON top.customer_phone = c.phone
), texts AS (
  SELECT *, CAST(abs(whole) AS VARCHAR) AS digits FROM figures
)
SELECT id AS customer_id, CAST(coalesce(n, 0) AS INTEGER) AS order_count, CAST(t AS DOUBLE) AS total,
       'Rs ' || CASE WHEN whole < 0 THEN '-' ELSE '' END ||
       CASE WHEN length(digits) <= 3 THEN digits
            ELSE reverse(rtrim(regexp_replace(reverse(left(digits, length(digits) - 3)), '(\d\d)', '\1,', 'g'), ','))
                 || ',' || right(digits, 3) END AS total_text,
       CASE WHEN latest IS NULL OR latest = '' THEN '-' ELSE latest END AS latest_status
FROM texts
