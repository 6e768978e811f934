-- needs: sales_window
SELECT product_id AS element, CAST(date_trunc('week', date) AS DATE) AS period_start,
       CAST(sum(quantity) AS BIGINT) AS units
FROM sales_window GROUP BY 1, 2
