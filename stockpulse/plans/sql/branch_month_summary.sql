-- needs: series_mart
SELECT branch, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(quantity) AS BIGINT) AS units, sum(price * quantity) AS revenue, sum(cost * quantity) AS cost,
       sum(price * quantity) - sum(cost * quantity) AS margin,
       count(DISTINCT folio) AS invoices, count(DISTINCT client_id) AS clients, count(DISTINCT product_id) AS products
FROM series_mart GROUP BY 1, 2, 3
