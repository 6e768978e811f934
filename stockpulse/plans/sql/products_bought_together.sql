-- needs: sales_mart
WITH lines AS (SELECT DISTINCT folio, product_id FROM sales_mart),
single AS (SELECT product_id, count(*) AS n FROM lines GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS invoices
  FROM lines a JOIN lines b ON a.folio = b.folio AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, invoices, a.n AS invoices_a, b.n AS invoices_b,
       CAST(invoices AS DOUBLE) * (SELECT count(DISTINCT folio) FROM lines) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
