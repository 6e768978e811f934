-- needs: sales_window
WITH q AS (
  SELECT product_id, count(*) AS n_rows, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3
  FROM sales_window GROUP BY product_id
), b AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
)
SELECT b.product_id, b.n_rows, b.q1, b.q3, b.lower, b.upper,
       count(*) FILTER (WHERE w.quantity < b.lower OR w.quantity > b.upper) AS n_outliers
FROM b JOIN sales_window w ON w.product_id = b.product_id
GROUP BY ALL
