-- needs: series_mart
WITH d AS (
  SELECT branch, product_id, date, sum(quantity) AS y FROM series_mart
  WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1, 2, 3
), g AS (
  SELECT s.branch, s.product_id, CAST(t.d AS DATE) AS date
  FROM (SELECT DISTINCT branch, product_id FROM d) s
  CROSS JOIN range(DATE '2025-01-01', DATE '2025-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT g.branch, g.product_id, g.date, CAST(COALESCE(d.y, 0) AS BIGINT) AS y
FROM g LEFT JOIN d ON d.branch = g.branch AND d.product_id = g.product_id AND d.date = g.date
