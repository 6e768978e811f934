-- needs: capture_time
WITH flagged AS (
  SELECT DISTINCT productoReferencia.existenciaId AS e, productoReferencia.codigo AS c
  FROM capture_time
  WHERE productoReferencia.existenciaId IS NOT NULL AND capture_date >= DATE '2025-11-20'
    AND productoReferencia.existenciaId NOT IN (SELECT _id FROM existence_snapshot WHERE _id IS NOT NULL)
)
SELECT h._id FROM existence_history h
WHERE NOT EXISTS (
  SELECT 1 FROM flagged f
  WHERE f.e IS NOT DISTINCT FROM h.productoReferencia.existenciaId
    AND f.c IS NOT DISTINCT FROM h.productoReferencia.codigo)
