-- needs: sales_window
WITH s AS (SELECT min(quantity)::DOUBLE AS lo, max(quantity)::DOUBLE AS hi FROM sales_window),
w AS (SELECT lo, hi, (hi - lo) / 100 AS width FROM s WHERE lo IS NOT NULL),
bins AS (SELECT b::INTEGER AS bin FROM w, range(0, CASE WHEN w.width = 0 THEN 1 ELSE 100 END) t(b)),
c AS (
  SELECT CASE WHEN w.width = 0 THEN 0 ELSE least(floor((q.quantity - w.lo) / w.width), 99) END::INTEGER AS bin,
         count(*) AS n
  FROM sales_window q, w GROUP BY 1
)
SELECT bins.bin, w.lo + bins.bin * w.width AS bin_start, w.lo + bins.bin * w.width + w.width AS bin_end,
       COALESCE(c.n, 0)::BIGINT AS count
FROM bins CROSS JOIN w LEFT JOIN c ON c.bin = bins.bin
