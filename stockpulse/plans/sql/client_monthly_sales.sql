-- needs: series_mart
SELECT s.branch, s.product_id, CAST(year(s.date) AS INTEGER) AS year, CAST(month(s.date) AS INTEGER) AS month,
       CAST(COALESCE(sum(s.quantity) FILTER (WHERE c.client_id IS NOT NULL), 0) AS BIGINT) AS client_units,
       count(*) FILTER (WHERE c.client_id IS NOT NULL) AS client_rows
FROM series_mart s LEFT JOIN client_catalog c ON c.client_id = s.client_id
GROUP BY 1, 2, 3, 4
