-- needs: capture_time
WITH entries AS (
  SELECT h._id, h.productoReferencia.codigo AS product_id, h.capture_date AS date,
         unnest(map_keys(h.almacenes)) AS storage_id, unnest(map_values(h.almacenes)) AS stock
  FROM capture_time h
  WHERE h.capture_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
), kept AS (
  SELECT * FROM entries
  WHERE stock IS NOT NULL AND storage_id IN (SELECT storage_id FROM storage_catalog)
)
SELECT product_id, date, stock, storage_id FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, date, storage_id ORDER BY _id DESC) AS rn FROM kept
) WHERE rn = 1
