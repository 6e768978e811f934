-- needs: inventory_rows
WITH w AS (SELECT * FROM inventory_rows WHERE date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'),
grid AS (
  SELECT p.product_id, CAST(d.d AS DATE) AS date, s.storage_id
  FROM (SELECT DISTINCT product_id FROM w) p
  CROSS JOIN (SELECT DISTINCT storage_id FROM storage_catalog) s
  CROSS JOIN range(DATE '2025-12-02', DATE '2025-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) d(d)
)
SELECT g.product_id, g.date, CAST(COALESCE(w.stock, 0) AS BIGINT) AS stock, g.storage_id
FROM grid g LEFT JOIN w ON w.product_id = g.product_id AND w.date = g.date AND w.storage_id = g.storage_id
