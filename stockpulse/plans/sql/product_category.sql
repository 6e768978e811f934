-- needs:
WITH dims AS (
  SELECT p.product_id,
         CASE WHEN EXISTS (SELECT 1 FROM category_catalog c WHERE c.category_id = p.category_id)
              THEN p.category_id ELSE 99999 END AS category_id
  FROM product_catalog p
), cats AS (
  SELECT category_id, category FROM category_catalog
  UNION ALL
  SELECT 99999, 'desconocido' WHERE NOT EXISTS (SELECT 1 FROM category_catalog WHERE category_id = 99999)
)
SELECT dims.product_id, cats.category FROM dims LEFT JOIN cats ON cats.category_id = dims.category_id
