-- needs: inventory_window
SELECT product_id AS element, date, CAST(sum(stock) AS BIGINT) AS stock FROM inventory_window GROUP BY 1, 2
