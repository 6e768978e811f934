-- needs: sales_mart
WITH w AS (
  SELECT product_id AS element, * FROM sales_mart WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND product_id IS NOT NULL
), v AS (
  SELECT DISTINCT 'monthly_units' AS criterion, element, CAST(sum(quantity) AS DOUBLE) AS value FROM w GROUP BY element, date_trunc('month', date)
  UNION ALL
  SELECT 'total_profit', element, sum((price - cost) * quantity) FROM w GROUP BY element
), ranked AS (
  SELECT criterion, CAST(row_number() OVER (PARTITION BY criterion ORDER BY value DESC, element) AS INTEGER) AS rank, element, value FROM v
)
SELECT * FROM ranked WHERE rank <= 5
