-- needs: dense_series
SELECT branch, product_id, date,
       CAST(CASE WHEN y > 0 THEN sum(y) OVER (PARTITION BY branch, product_id, date_trunc('month', date)) ELSE 0 END AS BIGINT) AS y
FROM dense_series
