-- needs: sales_mart
WITH r AS (
  SELECT product_id, quantity, date > DATE '2025-12-01' AS recent FROM sales_mart
  WHERE date > DATE '2025-12-01' - INTERVAL 365 DAY AND date <= DATE '2025-12-31'
), n AS (
  SELECT product_id, count(*) FILTER (WHERE recent) AS recent_rows, count(*) FILTER (WHERE NOT recent) AS base_rows,
         avg(quantity) FILTER (WHERE recent) AS recent_mean, avg(quantity) FILTER (WHERE NOT recent) AS base_mean
  FROM r GROUP BY 1
), gaps AS (
  SELECT v.product_id, v.quantity, count(*) FILTER (WHERE r.recent) AS recent_upto, count(*) FILTER (WHERE NOT r.recent) AS base_upto
  FROM (SELECT DISTINCT product_id, quantity FROM r) v JOIN r ON r.product_id = v.product_id AND r.quantity <= v.quantity GROUP BY 1, 2
)
SELECT n.*, max(abs(recent_upto / recent_rows - base_upto / base_rows)) AS drift
FROM n JOIN gaps USING (product_id) WHERE recent_rows > 0 AND base_rows > 0 GROUP BY ALL
