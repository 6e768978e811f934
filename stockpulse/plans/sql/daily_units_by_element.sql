-- needs: sales_window
SELECT product_id AS element, date, CAST(sum(quantity) AS BIGINT) AS units FROM sales_window GROUP BY 1, 2
