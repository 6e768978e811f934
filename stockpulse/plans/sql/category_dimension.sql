-- needs:
SELECT category_id, parent_id, category FROM category_catalog
UNION ALL
SELECT 99999, 0, 'desconocido' WHERE NOT EXISTS (SELECT 1 FROM category_catalog WHERE category_id = 99999)
