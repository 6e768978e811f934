-- needs: sales_mart
WITH p AS (
  SELECT branch,
    count(*) FILTER (WHERE date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31') AS n_c,
    count(*) FILTER (WHERE date BETWEEN DATE '2025-11-01' AND DATE '2025-12-01') AS n_p,
    CAST(sum(quantity) FILTER (WHERE date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31') AS DOUBLE) AS u_c,
    CAST(sum(quantity) FILTER (WHERE date BETWEEN DATE '2025-11-01' AND DATE '2025-12-01') AS DOUBLE) AS u_p,
    sum(cost) FILTER (WHERE date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31') AS c_c,
    sum(cost) FILTER (WHERE date BETWEEN DATE '2025-11-01' AND DATE '2025-12-01') AS c_p,
    sum(price * quantity) FILTER (WHERE date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31') AS i_c,
    sum(price * quantity) FILTER (WHERE date BETWEEN DATE '2025-11-01' AND DATE '2025-12-01') AS i_p
  FROM sales_mart
  WHERE branch IS NOT NULL AND date BETWEEN DATE '2025-11-01' AND DATE '2025-12-31'
  GROUP BY branch
), m AS (
  SELECT branch, 'units' AS metric, CASE WHEN n_c > 0 THEN u_c END AS current, CASE WHEN n_p > 0 THEN u_p END AS previous FROM p
  UNION ALL
  SELECT branch, 'total_cost', CASE WHEN n_c > 0 THEN round(c_c, 2) END, CASE WHEN n_p > 0 THEN round(c_p, 2) END FROM p
  UNION ALL
  SELECT branch, 'profit', CASE WHEN n_c > 0 THEN round(i_c - c_c, 2) END, CASE WHEN n_p > 0 THEN round(i_p - c_p, 2) END FROM p
)
SELECT branch, metric, current, previous,
       CASE WHEN current IS NULL OR previous IS NULL THEN NULL WHEN previous = 0 THEN 0.0
            ELSE round((current - previous) / previous * 100, 2) END AS growth
FROM m
