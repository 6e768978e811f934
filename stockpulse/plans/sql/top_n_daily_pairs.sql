-- needs: sales_window
WITH p AS (
  SELECT DISTINCT product_id AS element, CAST(sum(quantity) AS BIGINT) AS units
  FROM sales_window GROUP BY product_id, date
)
SELECT CAST(row_number() OVER (ORDER BY units DESC, element) AS INTEGER) AS rank, element, units
FROM p ORDER BY units DESC, element LIMIT 5
