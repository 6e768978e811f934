-- needs:
SELECT 'invoice_lines' AS table_name, [CAST("factura" AS VARCHAR), CAST("articulo" AS VARCHAR), CAST("fecha" AS VARCHAR), CAST("cliente" AS VARCHAR)] AS key_value, count(*) AS n FROM invoice_lines GROUP BY "factura", "articulo", "fecha", "cliente" HAVING count(*) > 1
UNION ALL
SELECT 'existence_history' AS table_name, [CAST(productoReferencia.codigo AS VARCHAR), CAST("fechaRegistro" AS VARCHAR)] AS key_value, count(*) AS n FROM existence_history GROUP BY productoReferencia.codigo, "fechaRegistro" HAVING count(*) > 1
UNION ALL
SELECT 'existence_snapshot' AS table_name, [CAST("codigo" AS VARCHAR)] AS key_value, count(*) AS n FROM existence_snapshot GROUP BY "codigo" HAVING count(*) > 1
UNION ALL
SELECT 'product_catalog' AS table_name, [CAST("product_id" AS VARCHAR)] AS key_value, count(*) AS n FROM product_catalog GROUP BY "product_id" HAVING count(*) > 1
UNION ALL
SELECT 'category_catalog' AS table_name, [CAST("category_id" AS VARCHAR)] AS key_value, count(*) AS n FROM category_catalog GROUP BY "category_id" HAVING count(*) > 1
UNION ALL
SELECT 'client_catalog' AS table_name, [CAST("client_id" AS VARCHAR)] AS key_value, count(*) AS n FROM client_catalog GROUP BY "client_id" HAVING count(*) > 1
UNION ALL
SELECT 'storage_catalog' AS table_name, [CAST("storage_id" AS VARCHAR)] AS key_value, count(*) AS n FROM storage_catalog GROUP BY "storage_id" HAVING count(*) > 1
UNION ALL
SELECT 'branch_states' AS table_name, [CAST("branch" AS VARCHAR)] AS key_value, count(*) AS n FROM branch_states GROUP BY "branch" HAVING count(*) > 1
UNION ALL
SELECT 'rates_history' AS table_name, [CAST("date" AS VARCHAR)] AS key_value, count(*) AS n FROM rates_history GROUP BY "date" HAVING count(*) > 1
UNION ALL
SELECT 'rates_extracted' AS table_name, [CAST("date" AS VARCHAR)] AS key_value, count(*) AS n FROM rates_extracted GROUP BY "date" HAVING count(*) > 1
