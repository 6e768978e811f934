-- needs: sales_mart
SELECT * FROM sales_mart
