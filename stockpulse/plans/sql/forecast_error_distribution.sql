-- needs: series_mart
WITH w AS (
  SELECT CAST(DATE '2021-01-01' + INTERVAL (k) MONTH AS DATE) AS s FROM range(0, 60 - 7 + 1) r(k)
), e AS (
  SELECT s.branch, s.product_id, w.s,
         abs(COALESCE(sum(CASE WHEN date < w.s + 180 THEN quantity ELSE -quantity END), 0)) AS rmse
  FROM w JOIN series_mart s ON s.date >= w.s + 150 AND s.date < w.s + 210 GROUP BY 1, 2, 3
), every AS (
  SELECT p.branch, CAST(COALESCE(e.rmse, 0) AS DOUBLE) AS rmse
  FROM (SELECT DISTINCT branch, product_id FROM series_mart) p CROSS JOIN w
  LEFT JOIN e ON e.branch = p.branch AND e.product_id = p.product_id AND e.s = w.s
)
SELECT branch, count(*) AS scores, avg(rmse) AS rmse_avg, stddev_pop(rmse) AS rmse_std, min(rmse) AS rmse_min, max(rmse) AS rmse_max
FROM every GROUP BY 1
