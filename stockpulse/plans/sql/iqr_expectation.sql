-- needs: series_mart
WITH b AS (
  SELECT branch, product_id, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3
  FROM series_mart GROUP BY 1, 2
)
SELECT s.branch, s.product_id, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT (s.quantity > b.q1 - 1.5 * (b.q3 - b.q1) AND s.quantity <= b.q3 + 1.5 * (b.q3 - b.q1)))
         AS n_unexpected,
       count(*) FILTER (WHERE NOT (s.quantity > b.q1 - 1.5 * (b.q3 - b.q1) AND s.quantity <= b.q3 + 1.5 * (b.q3 - b.q1))) = 0
         AS success
FROM series_mart s JOIN b ON b.branch = s.branch AND b.product_id = s.product_id
GROUP BY 1, 2
