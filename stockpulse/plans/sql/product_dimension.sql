-- needs:
SELECT p.product_id,
       CASE WHEN EXISTS (SELECT 1 FROM category_catalog c WHERE c.category_id = p.category_id)
            THEN p.category_id ELSE 99999 END AS category_id,
       p.description, p.cost, p.buy_coin, p.sell_coin
FROM product_catalog p
