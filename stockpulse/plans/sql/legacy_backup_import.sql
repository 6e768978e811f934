-- needs:
SELECT 'category_catalog' AS target, idCategoria AS category_id, idPadre AS parent_id, nombre AS category, NULL AS product_id,
       NULL AS description, NULL AS cost, NULL AS buy_coin, NULL AS sell_coin, NULL AS date, NULL AS exchange_rate, NULL AS fallback,
       NULL AS articulo, NULL AS cantidad, NULL AS precio, NULL AS total, NULL AS factura, NULL AS fecha, NULL AS almacen,
       NULL AS cliente, NULL AS captured_at
FROM legacy_categories WHERE idCategoria IS DISTINCT FROM 99999
UNION ALL BY NAME
SELECT 'category_catalog' AS target, 99999 AS category_id, 0 AS parent_id, 'desconocido' AS category
UNION ALL BY NAME
SELECT 'product_catalog' AS target, * FROM legacy_products
UNION ALL BY NAME
SELECT 'rates_history' AS target, Date AS date, Close AS exchange_rate FROM legacy_rates
UNION ALL BY NAME
SELECT 'rates_extracted' AS target, date, exchange_rate, '' AS fallback FROM (
  SELECT CAST(fetched_at AS DATE) AS date, exchange_rate,
         row_number() OVER (PARTITION BY CAST(fetched_at AS DATE) ORDER BY fetched_at DESC, exchange_rate DESC NULLS LAST) AS n
  FROM legacy_fetched_rates WHERE fetched_at IS NOT NULL) WHERE n = 1
UNION ALL BY NAME
SELECT 'invoice_lines' AS target, * FROM legacy_invoice_lines
