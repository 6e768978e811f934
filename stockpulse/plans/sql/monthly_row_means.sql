-- needs: series_mart
WITH r AS (
  SELECT branch, product_id, date_trunc('month', date) AS m,
         CASE WHEN client_id IN (SELECT client_id FROM client_catalog WHERE client_id IS NOT NULL) THEN 1 END AS registered
  FROM series_mart
)
SELECT branch, product_id, count(*) / count(DISTINCT m) AS avg_rows,
       count(registered) / nullif(count(DISTINCT m) FILTER (WHERE registered = 1), 0) AS avg_client_rows
FROM r GROUP BY 1, 2
