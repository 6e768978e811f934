-- needs: dense_series
SELECT branch, product_id, date, y,
       (y - avg(y) OVER w) / CASE WHEN stddev_pop(y) OVER w = 0 THEN 1 ELSE stddev_pop(y) OVER w END AS z
FROM dense_series
WINDOW w AS (PARTITION BY branch, product_id)
