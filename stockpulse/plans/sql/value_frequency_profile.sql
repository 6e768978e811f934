-- needs: sales_mart
SELECT 'branch' AS column_name, branch AS value, count(*) AS n FROM sales_mart GROUP BY 2
UNION ALL SELECT 'category', category, count(*) FROM sales_mart GROUP BY 2
UNION ALL SELECT 'sale_storage_id', sale_storage_id, count(*) FROM sales_mart GROUP BY 2
UNION ALL SELECT 'client_id', client_id, count(*) FROM sales_mart GROUP BY 2
