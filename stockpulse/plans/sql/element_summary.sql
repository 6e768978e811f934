-- needs: sales_window
SELECT product_id AS element, CAST(sum(quantity) AS BIGINT) AS units, min(cost) AS min_cost
FROM sales_window GROUP BY 1
