-- needs: inventory_mart
SELECT * FROM inventory_mart
