-- needs: clean_sales product_category
SELECT s.product_id, s.description, s.quantity, s.date, s.total, s.price, s.cost, s.client_id, s.folio,
       s.sale_storage_id, st.branch_id, st.branch, pc.category
FROM clean_sales s
LEFT JOIN storage_catalog st ON st.storage_id = s.sale_storage_id
LEFT JOIN product_category pc ON pc.product_id = s.product_id
