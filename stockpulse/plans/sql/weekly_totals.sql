-- needs: series_mart
SELECT branch, product_id, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS week,
       CAST(sum(quantity) AS BIGINT) AS units
FROM series_mart GROUP BY 1, 2, 3, 4
