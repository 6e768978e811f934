-- needs: sales_mart
WITH branches AS (SELECT DISTINCT branch FROM sales_mart WHERE branch IS NOT NULL),
win AS (SELECT * FROM sales_mart WHERE date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' AND branch IS NOT NULL),
src AS (
  SELECT * FROM win
  UNION ALL
  SELECT * FROM sales_mart WHERE branch IN (SELECT branch FROM branches) AND branch NOT IN (SELECT branch FROM win)
), per AS (
  SELECT branch, 'product_id' AS level, product_id AS element, CAST(sum(quantity) AS BIGINT) AS units FROM src GROUP BY 1, 2, 3
  UNION ALL
  SELECT branch, 'category', category, CAST(sum(quantity) AS BIGINT) FROM src GROUP BY 1, 2, 3
)
SELECT branch, level, element, units FROM (
  SELECT *, row_number() OVER (PARTITION BY branch, level ORDER BY units DESC, element) AS rn FROM per
) WHERE rn = 1
