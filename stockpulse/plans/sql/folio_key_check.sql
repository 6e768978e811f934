-- needs: sales_mart
SELECT count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT folio, product_id, date, client_id FROM sales_mart)) AS n_keys,
       count(DISTINCT folio) AS n_folios,
       count(*) = (SELECT count(*) FROM (SELECT DISTINCT folio, product_id, date, client_id FROM sales_mart)) AS passed
FROM sales_mart
