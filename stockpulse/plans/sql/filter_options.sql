-- needs: sales_mart
SELECT DISTINCT 'product_id' AS kind, product_id AS value FROM sales_mart WHERE product_id IS NOT NULL
UNION
SELECT DISTINCT 'category', category FROM sales_mart WHERE category IS NOT NULL
UNION
SELECT DISTINCT 'branch', branch FROM sales_mart WHERE branch IS NOT NULL
