-- needs: inventory_rows product_category
SELECT i.product_id, i.date, i.stock, i.storage_id, s.branch, pc.category
FROM inventory_rows i
JOIN storage_catalog s ON s.storage_id = i.storage_id
JOIN product_category pc ON pc.product_id = i.product_id
