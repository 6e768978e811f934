-- needs: series_mart
WITH w AS (
  SELECT CAST(DATE '2021-01-01' + INTERVAL (k) MONTH AS DATE) AS window_start,
         CAST(DATE '2021-01-01' + INTERVAL (k + 7) MONTH AS DATE) AS window_end
  FROM range(0, 60 - 7 + 1) r(k)
)
SELECT w.window_start, s.branch, s.product_id, s.date, s.quantity, s.folio, s.client_id
FROM series_mart s JOIN w ON s.date >= w.window_start AND s.date < w.window_end
