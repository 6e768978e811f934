-- needs:
SELECT 'invoice_lines' AS table_name, 'articulo' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "articulo" IS NULL) AS n_null FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'cantidad' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "cantidad" IS NULL) AS n_null FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'precio' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "precio" IS NULL) AS n_null FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'total' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "total" IS NULL) AS n_null FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'factura' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "factura" IS NULL) AS n_null FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'fecha' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fecha" IS NULL) AS n_null FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'almacen' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "almacen" IS NULL) AS n_null FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'cliente' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "cliente" IS NULL) AS n_null FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'captured_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "captured_at" IS NULL) AS n_null FROM invoice_lines
UNION ALL
SELECT 'existence_history' AS table_name, '_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "_id" IS NULL) AS n_null FROM existence_history
UNION ALL
SELECT 'existence_history' AS table_name, 'fechaRegistro' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fechaRegistro" IS NULL) AS n_null FROM existence_history
UNION ALL
SELECT 'existence_history' AS table_name, 'productoReferencia' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "productoReferencia" IS NULL) AS n_null FROM existence_history
UNION ALL
SELECT 'existence_history' AS table_name, 'activo' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "activo" IS NULL) AS n_null FROM existence_history
UNION ALL
SELECT 'existence_history' AS table_name, 'almacenes' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "almacenes" IS NULL) AS n_null FROM existence_history
UNION ALL
SELECT 'existence_snapshot' AS table_name, '_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "_id" IS NULL) AS n_null FROM existence_snapshot
UNION ALL
SELECT 'existence_snapshot' AS table_name, 'codigo' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "codigo" IS NULL) AS n_null FROM existence_snapshot
UNION ALL
SELECT 'existence_snapshot' AS table_name, 'activo' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "activo" IS NULL) AS n_null FROM existence_snapshot
UNION ALL
SELECT 'existence_snapshot' AS table_name, 'almacenes' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "almacenes" IS NULL) AS n_null FROM existence_snapshot
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "product_id" IS NULL) AS n_null FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'category_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "category_id" IS NULL) AS n_null FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'description' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "description" IS NULL) AS n_null FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'cost' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "cost" IS NULL) AS n_null FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'buy_coin' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "buy_coin" IS NULL) AS n_null FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'sell_coin' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "sell_coin" IS NULL) AS n_null FROM product_catalog
UNION ALL
SELECT 'category_catalog' AS table_name, 'category_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "category_id" IS NULL) AS n_null FROM category_catalog
UNION ALL
SELECT 'category_catalog' AS table_name, 'parent_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "parent_id" IS NULL) AS n_null FROM category_catalog
UNION ALL
SELECT 'category_catalog' AS table_name, 'category' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "category" IS NULL) AS n_null FROM category_catalog
UNION ALL
SELECT 'client_catalog' AS table_name, 'client_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "client_id" IS NULL) AS n_null FROM client_catalog
UNION ALL
SELECT 'client_catalog' AS table_name, 'city' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "city" IS NULL) AS n_null FROM client_catalog
UNION ALL
SELECT 'storage_catalog' AS table_name, 'storage_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "storage_id" IS NULL) AS n_null FROM storage_catalog
UNION ALL
SELECT 'storage_catalog' AS table_name, 'branch_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "branch_id" IS NULL) AS n_null FROM storage_catalog
UNION ALL
SELECT 'storage_catalog' AS table_name, 'branch' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "branch" IS NULL) AS n_null FROM storage_catalog
UNION ALL
SELECT 'branch_states' AS table_name, 'branch' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "branch" IS NULL) AS n_null FROM branch_states
UNION ALL
SELECT 'branch_states' AS table_name, 'state' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "state" IS NULL) AS n_null FROM branch_states
UNION ALL
SELECT 'rates_history' AS table_name, 'date' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "date" IS NULL) AS n_null FROM rates_history
UNION ALL
SELECT 'rates_history' AS table_name, 'exchange_rate' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "exchange_rate" IS NULL) AS n_null FROM rates_history
UNION ALL
SELECT 'rates_extracted' AS table_name, 'date' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "date" IS NULL) AS n_null FROM rates_extracted
UNION ALL
SELECT 'rates_extracted' AS table_name, 'exchange_rate' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "exchange_rate" IS NULL) AS n_null FROM rates_extracted
UNION ALL
SELECT 'rates_extracted' AS table_name, 'fallback' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "fallback" IS NULL) AS n_null FROM rates_extracted
