-- needs: inventory_mart capture_time
WITH captures AS (
  SELECT DISTINCT productoReferencia.codigo AS product_id, capture_date AS date FROM capture_time
  WHERE capture_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
), pairs AS (SELECT DISTINCT branch, product_id FROM inventory_mart
), daily AS (
  SELECT p.branch, p.product_id, c.date,
         COALESCE((SELECT sum(i.stock) FROM inventory_mart i WHERE i.branch IS NOT DISTINCT FROM p.branch
                   AND i.product_id = p.product_id AND i.date = c.date), 0) AS stock
  FROM pairs p JOIN captures c ON c.product_id = p.product_id
), marked AS (
  SELECT *, lag(stock) OVER w AS before, lead(date) OVER w AS following,
         row_number() OVER w - row_number() OVER (PARTITION BY branch, product_id, stock > 0 ORDER BY date) AS run
  FROM daily WINDOW w AS (PARTITION BY branch, product_id ORDER BY date)
)
SELECT branch, product_id, min(date) AS first_date, max(date) AS last_date, count(*) AS captures,
       CAST(arg_min(before, date) AS BIGINT) AS stock_before,
       arg_max_null(following, date) AS restocked_on
FROM marked WHERE stock <= 0 GROUP BY branch, product_id, run HAVING bool_or(before > 0)
