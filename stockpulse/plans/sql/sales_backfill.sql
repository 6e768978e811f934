-- needs: clean_sales
SELECT * FROM clean_sales
