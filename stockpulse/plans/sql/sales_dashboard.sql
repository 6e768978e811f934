-- needs: sales_window
WITH place AS (SELECT branch FROM sales_window WHERE branch IS NOT NULL GROUP BY 1 ORDER BY sum(quantity) DESC, branch LIMIT 1),
here AS (SELECT * FROM sales_window WHERE branch = (SELECT branch FROM place)),
best AS (SELECT product_id FROM here GROUP BY 1 ORDER BY sum(quantity) DESC, product_id LIMIT 1),
chosen AS (SELECT * FROM sales_window WHERE product_id = (SELECT product_id FROM best)),
range_of AS (SELECT min(quantity)::DOUBLE AS lo, max(quantity)::DOUBLE AS hi FROM chosen WHERE branch = (SELECT branch FROM place)),
bins AS (SELECT b::INTEGER AS bin FROM range_of, range(0, CASE WHEN hi = lo THEN 1 ELSE 100 END) t(b) WHERE lo IS NOT NULL),
filled AS (
  SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((quantity - lo) / ((hi - lo) / 100)), 99) END::INTEGER AS bin, count(*) AS n
  FROM chosen, range_of WHERE branch = (SELECT branch FROM place) GROUP BY 1
), v AS (SELECT product_id, sum(quantity) * min(cost) AS v FROM here GROUP BY 1)
SELECT 'branch_daily' AS panel, product_id AS item, date, CAST(sum(quantity) AS DOUBLE) AS value
FROM chosen WHERE branch = (SELECT branch FROM place) GROUP BY product_id, date
UNION ALL
SELECT 'global_daily', product_id, date, CAST(sum(quantity) AS DOUBLE) FROM chosen GROUP BY product_id, date
UNION ALL
SELECT 'histogram', CAST(bins.bin AS VARCHAR), NULL, CAST(COALESCE(n, 0) AS DOUBLE) FROM bins LEFT JOIN filled ON filled.bin = bins.bin
UNION ALL
SELECT 'state', s.state, NULL, CAST(COALESCE(sum(c.quantity), 0) AS DOUBLE)
FROM branch_states s LEFT JOIN chosen c ON c.branch = s.branch GROUP BY s.state
UNION ALL
SELECT 'abc', product_id, NULL, sum(v) OVER (ORDER BY v DESC, product_id ROWS UNBOUNDED PRECEDING) / nullif(sum(v) OVER (), 0) FROM v
