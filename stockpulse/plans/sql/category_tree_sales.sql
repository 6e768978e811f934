-- needs: sales_mart product_dimension category_dimension
WITH RECURSIVE own AS (
  SELECT d.category_id, sum(m.quantity) AS units
  FROM (SELECT product_id, quantity FROM sales_mart WHERE date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31') m
  JOIN (SELECT DISTINCT product_id, category_id FROM product_dimension) d ON d.product_id = m.product_id GROUP BY 1
), under(category_id, above) AS (
  SELECT category_id, parent_id FROM category_dimension WHERE parent_id IN (SELECT category_id FROM category_dimension)
  UNION
  SELECT u.category_id, c.parent_id FROM under u JOIN category_dimension c ON c.category_id = u.above
  WHERE c.parent_id IN (SELECT category_id FROM category_dimension)
), below AS (
  SELECT u.above AS category_id, sum(o.units) AS units FROM under u JOIN own o ON o.category_id = u.category_id
  WHERE u.above <> u.category_id GROUP BY 1
)
SELECT c.category_id, c.parent_id, c.category, CAST(COALESCE(o.units, 0) AS BIGINT) AS own_units,
       CAST(COALESCE(o.units, 0) + COALESCE(b.units, 0) AS BIGINT) AS total_units
FROM category_dimension c LEFT JOIN own o ON o.category_id = c.category_id LEFT JOIN below b ON b.category_id = c.category_id
