-- needs: sales_window
WITH d AS (
  SELECT product_id AS element, date_diff('day', DATE '2025-12-01', date) AS x, sum(quantity) AS y
  FROM sales_window GROUP BY 1, 2
)
SELECT element, count(*) AS n_days,
       CASE WHEN count(*) < 2 THEN NULL ELSE regr_slope(y, x) END AS slope,
       CASE WHEN count(*) < 2 THEN NULL ELSE regr_intercept(y, x) END AS intercept
FROM d GROUP BY element
