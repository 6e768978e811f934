-- needs: sales_mart
WITH w AS (
  SELECT m.*, COALESCE(b.state, 'UNKNOWN') AS state, m.price * m.quantity AS income
  FROM sales_mart m LEFT JOIN branch_states b ON b.branch = m.branch
  WHERE m.date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
), q AS (
  SELECT product_id, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3
  FROM w GROUP BY product_id
)
SELECT w.product_id, w.description, w.quantity, w.date, w.total, w.price, w.cost, w.client_id, w.folio,
       w.sale_storage_id, w.branch_id, w.branch, w.category, w.state, w.income,
       (w.quantity < q.q1 - 1.5 * (q.q3 - q.q1) OR w.quantity > q.q3 + 1.5 * (q.q3 - q.q1)) AS is_outlier
FROM w JOIN q ON q.product_id = w.product_id
