-- needs: clean_sales inventory_rows
SELECT 'sales.sale_storage_id' AS relation, count(*) AS orphan_rows, count(DISTINCT sale_storage_id) AS orphan_values
FROM clean_sales WHERE sale_storage_id IS NOT NULL AND sale_storage_id NOT IN (SELECT storage_id FROM storage_catalog)
UNION ALL
SELECT 'sales.product_id', count(*), count(DISTINCT product_id)
FROM clean_sales WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog)
UNION ALL
SELECT 'inventory.storage_id', count(*), count(DISTINCT storage_id)
FROM inventory_rows WHERE storage_id IS NOT NULL AND storage_id NOT IN (SELECT storage_id FROM storage_catalog)
UNION ALL
SELECT 'products.category_id', count(*), count(DISTINCT category_id)
FROM product_catalog WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category_catalog)
