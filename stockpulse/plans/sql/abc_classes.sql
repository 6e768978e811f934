-- needs: sales_window
WITH per AS (
  SELECT product_id AS element, CAST(sum(quantity) AS BIGINT) AS total_sales, min(cost) AS min_cost
  FROM sales_window GROUP BY 1
), v AS (
  SELECT *, total_sales * min_cost AS annual_value FROM per
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY annual_value DESC, element) AS INTEGER) AS rank,
         sum(annual_value) OVER (ORDER BY annual_value DESC, element ROWS UNBOUNDED PRECEDING) AS cum,
         sum(annual_value) OVER () AS total
  FROM v
)
SELECT element, rank, total_sales, min_cost, annual_value,
       CASE WHEN total = 0 THEN NULL ELSE cum / total END AS cumulative_share,
       CASE WHEN total = 0 THEN NULL WHEN cum / total <= 0.80 THEN 'Alta'
            WHEN cum / total <= 0.95 THEN 'Media' ELSE 'Baja' END AS abc_class
FROM r
