-- needs: sales_mart
WITH d AS (
  SELECT product_id, branch, count(DISTINCT date) AS n_days FROM sales_mart WHERE branch IS NOT NULL GROUP BY 1, 2
)
SELECT product_id, branch, n_days FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n_days DESC, branch) AS rn FROM d
) WHERE rn = 1
