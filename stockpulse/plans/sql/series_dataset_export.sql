-- needs: series_mart
SELECT branch, product_id, date, quantity, client_id, cost, folio,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS week
FROM series_mart WHERE date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'
