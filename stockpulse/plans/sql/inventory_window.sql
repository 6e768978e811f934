-- needs: inventory_mart
SELECT m.*, COALESCE(b.state, 'UNKNOWN') AS state
FROM inventory_mart m LEFT JOIN branch_states b ON b.branch = m.branch
WHERE m.date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'
