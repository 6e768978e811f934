-- needs: inventory_window
WITH s AS (
  SELECT b.state, sum(w.stock) AS stock
  FROM inventory_window w JOIN branch_states b ON b.branch = w.branch
  WHERE w.date = DATE '2025-12-31' GROUP BY b.state
)
SELECT st.state, CAST(COALESCE(s.stock, 0) AS BIGINT) AS stock
FROM (SELECT DISTINCT state FROM branch_states) st LEFT JOIN s ON s.state = st.state
