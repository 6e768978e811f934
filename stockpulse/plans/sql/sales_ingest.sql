-- needs: clean_sales
SELECT * FROM clean_sales WHERE date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
