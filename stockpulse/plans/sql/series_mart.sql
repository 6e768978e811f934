-- needs: sales_mart
SELECT * FROM sales_mart WHERE branch IS NOT NULL
