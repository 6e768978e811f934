-- needs: series_mart inventory_mart capture_time
WITH sold AS (
  SELECT branch, product_id, sum(quantity) AS sold FROM series_mart
  WHERE date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31' GROUP BY 1, 2
), latest AS (
  SELECT productoReferencia.codigo AS product_id, max(capture_date) AS stock_date FROM capture_time
  WHERE capture_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' GROUP BY 1
), stock AS (
  SELECT i.branch, i.product_id, sum(i.stock) AS stock
  FROM inventory_mart i JOIN latest l ON l.product_id = i.product_id AND l.stock_date = i.date
  WHERE i.branch IS NOT NULL GROUP BY 1, 2
), pairs AS (
  SELECT branch, product_id, COALESCE(sold, 0) AS sold, COALESCE(stock, 0) AS found
  FROM sold FULL JOIN stock USING (branch, product_id)
), plan AS (
  SELECT p.branch, p.product_id, l.stock_date, CASE WHEN l.stock_date IS NOT NULL THEN found END AS stock, sold
  FROM pairs p LEFT JOIN latest l ON l.product_id = p.product_id WHERE sold > 0 OR found > 0
)
SELECT branch, product_id, stock_date, CAST(stock AS BIGINT) AS stock, CAST(sold AS BIGINT) AS sold,
       CAST(CASE WHEN sold <> 0 THEN stock * 30 / sold END AS DOUBLE) AS cover_days,
       CAST(CASE WHEN stock IS NOT NULL THEN greatest(sold - stock, 0) END AS BIGINT) AS shortfall
FROM plan
