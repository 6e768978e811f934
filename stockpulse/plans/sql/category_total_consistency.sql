-- needs: series_mart
WITH p AS (SELECT branch, sum(u) AS by_product FROM (SELECT branch, product_id, sum(quantity) AS u FROM series_mart GROUP BY 1, 2) GROUP BY 1),
c AS (SELECT branch, sum(u) AS by_category FROM (SELECT branch, category, sum(quantity) AS u FROM series_mart GROUP BY 1, 2) GROUP BY 1)
SELECT p.branch, CAST(by_product AS BIGINT) AS by_product, CAST(by_category AS BIGINT) AS by_category,
       by_product = by_category AS consistent
FROM p JOIN c ON c.branch = p.branch
