-- needs: series_mart
WITH m AS (
  SELECT branch, product_id, date_trunc('month', date) AS month, sum(quantity) AS y FROM series_mart GROUP BY 1, 2, 3
), f AS (SELECT branch, product_id, min(month) AS first FROM m GROUP BY 1, 2),
g AS (
  SELECT f.branch, f.product_id, CAST(t.mo AS DATE) AS month
  FROM f, range(f.first, DATE '2025-12-01' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(mo)
), y AS (
  SELECT g.branch, g.product_id, g.month, COALESCE(m.y, 0) AS y
  FROM g LEFT JOIN m ON m.branch = g.branch AND m.product_id = g.product_id AND m.month = g.month
), p AS (
  SELECT *, lag(y) OVER (PARTITION BY branch, product_id ORDER BY month) AS p FROM y
), pp AS (
  SELECT *, sign(p - lag(p) OVER w) = sign(y - lag(y) OVER w) AS same
  FROM p WHERE p IS NOT NULL WINDOW w AS (PARTITION BY branch, product_id ORDER BY month)
)
SELECT branch, product_id, count(*) AS n, avg(abs(p - y)) AS mae, avg(p - y) AS mfe, sqrt(avg((p - y) * (p - y))) AS rmse,
       CASE WHEN count(same) > 0 THEN count(*) FILTER (WHERE same) / count(same) END AS da
FROM pp GROUP BY 1, 2
