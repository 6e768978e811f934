-- needs: inventory_rows
SELECT * FROM inventory_rows WHERE date BETWEEN DATE '2025-12-28' AND DATE '2025-12-31'
