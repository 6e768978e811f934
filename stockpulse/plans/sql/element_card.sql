-- needs: sales_window
WITH card AS (
  SELECT product_id, round(max(cost), 2) AS cost_per_unit, round(min(price), 2) AS min_price,
         round(max(price), 2) AS max_price, min(category) AS category
  FROM sales_window GROUP BY product_id
), du AS (
  SELECT product_id, date, sum(quantity) AS day_units FROM sales_window GROUP BY 1, 2
), pairs AS (
  SELECT DISTINCT w.product_id, w.client_id, du.day_units
  FROM sales_window w JOIN du ON du.product_id = w.product_id AND du.date = w.date
  WHERE w.client_id IS NOT NULL
), top AS (
  SELECT product_id, string_agg(client_id, ',' ORDER BY day_units DESC, client_id) AS top_clients FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day_units DESC, client_id) AS rn FROM pairs
  ) WHERE rn <= 5 GROUP BY product_id
)
SELECT card.*, top.top_clients FROM card LEFT JOIN top ON top.product_id = card.product_id
