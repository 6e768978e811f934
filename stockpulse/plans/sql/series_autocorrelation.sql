-- needs: dense_series
WITH c AS (
  SELECT branch, product_id, date, y - avg(y) OVER (PARTITION BY branch, product_id) AS c,
         count(*) OVER (PARTITION BY branch, product_id) AS n,
         row_number() OVER (PARTITION BY branch, product_id ORDER BY date) AS t
  FROM dense_series
), den AS (SELECT branch, product_id, max(n) AS n, sum(c * c) AS s0 FROM c GROUP BY 1, 2),
lags AS (SELECT CAST(k AS INTEGER) AS lag FROM range(0, 21) r(k)),
num AS (
  SELECT a.branch, a.product_id, l.lag, sum(a.c * b.c) AS s
  FROM c a CROSS JOIN lags l
  JOIN c b ON b.branch = a.branch AND b.product_id = a.product_id AND b.t = a.t + l.lag
  GROUP BY 1, 2, 3
)
SELECT den.branch, den.product_id, l.lag,
       CASE WHEN den.s0 = 0 THEN NULL ELSE COALESCE(num.s, 0) / den.s0 END AS acf
FROM den CROSS JOIN lags l
LEFT JOIN num ON num.branch = den.branch AND num.product_id = den.product_id AND num.lag = l.lag
WHERE l.lag < den.n
