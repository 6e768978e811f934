-- needs: dense_series
SELECT branch, product_id, date, value FROM (
  SELECT branch, product_id, date,
         CAST(y - lag(y) OVER (PARTITION BY branch, product_id ORDER BY date) AS BIGINT) AS value,
         row_number() OVER (PARTITION BY branch, product_id ORDER BY date) AS pos
  FROM dense_series
) WHERE pos > 1
