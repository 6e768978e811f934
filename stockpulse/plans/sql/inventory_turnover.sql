-- needs: sales_mart inventory_mart
WITH s AS (
  SELECT branch, product_id, sum(quantity) AS sold FROM sales_mart
  WHERE date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31' GROUP BY 1, 2
), d AS (
  SELECT branch, product_id, date, sum(stock)::DOUBLE AS day_stock FROM inventory_mart
  WHERE date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31' GROUP BY 1, 2, 3
), a AS (SELECT branch, product_id, avg(day_stock) AS avg_stock FROM d GROUP BY 1, 2),
u AS (
  SELECT branch, product_id, sold, NULL::DOUBLE AS avg_stock FROM s
  UNION ALL
  SELECT branch, product_id, NULL, avg_stock FROM a
), g AS (
  SELECT branch, product_id, CAST(COALESCE(sum(sold), 0) AS BIGINT) AS sold, max(avg_stock) AS avg_stock
  FROM u GROUP BY branch, product_id
)
SELECT branch, product_id, sold, avg_stock,
       CASE WHEN avg_stock IS NULL OR avg_stock = 0 THEN NULL ELSE sold / avg_stock END AS turnover
FROM g
