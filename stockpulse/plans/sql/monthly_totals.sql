-- needs: series_mart
SELECT branch, product_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(quantity) AS BIGINT) AS units
FROM series_mart GROUP BY 1, 2, 3, 4
