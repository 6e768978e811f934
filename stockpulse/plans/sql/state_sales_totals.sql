-- needs: sales_window
WITH s AS (
  SELECT b.state, sum(w.quantity) AS units
  FROM sales_window w JOIN branch_states b ON b.branch = w.branch GROUP BY b.state
)
SELECT st.state, CAST(COALESCE(s.units, 0) AS BIGINT) AS units
FROM (SELECT DISTINCT state FROM branch_states) st LEFT JOIN s ON s.state = st.state
