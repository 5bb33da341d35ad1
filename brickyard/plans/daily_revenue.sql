SELECT CAST(created_at AS DATE) AS date,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS revenue,
       CAST(count(*) AS BIGINT) AS orders
FROM shop_orders
WHERE status IS NOT NULL AND status NOT IN ('cancelled', 'rejected')
  AND created_at >= TIMESTAMP '2025-12-23 12:00:00'
GROUP BY 1
