-- needs: sales_mart
WITH p AS (
  SELECT branch, product_id, CAST(sum(quantity) AS BIGINT) AS units FROM sales_mart
  WHERE branch IS NOT NULL AND product_id NOT LIKE '%CARGO%' AND product_id NOT LIKE '%SOF%'
    AND product_id NOT LIKE '%ESDMSF%' AND product_id NOT LIKE '%ESDKPK%' AND product_id NOT LIKE '%SERVICIO%'
    AND product_id NOT LIKE '%GARANTÍA%'
  GROUP BY 1, 2
)
SELECT branch, rank, product_id, units FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY branch ORDER BY units DESC, product_id) AS INTEGER) AS rank FROM p
) WHERE rank <= 10
