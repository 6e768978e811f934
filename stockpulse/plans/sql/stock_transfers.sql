-- needs: replenishment_plan
WITH sides AS (
  SELECT product_id, branch, 'from' AS side, stock - sold AS units FROM replenishment_plan WHERE stock > sold
  UNION ALL
  SELECT product_id, branch, 'to', shortfall FROM replenishment_plan WHERE shortfall > 0
), line AS (
  SELECT *, sum(units) OVER (PARTITION BY product_id, side ORDER BY units DESC, branch ROWS UNBOUNDED PRECEDING) AS stop FROM sides
)
SELECT a.product_id, a.branch AS from_branch, b.branch AS to_branch,
       CAST(least(a.stop, b.stop) - greatest(a.stop - a.units, b.stop - b.units) AS BIGINT) AS units
FROM line a JOIN line b ON a.product_id = b.product_id AND a.side = 'from' AND b.side = 'to'
WHERE least(a.stop, b.stop) > greatest(a.stop - a.units, b.stop - b.units)
