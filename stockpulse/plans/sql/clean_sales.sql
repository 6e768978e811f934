-- needs: invoice_time rates_clean
WITH conv AS (
  SELECT p.articulo AS product_id, c.description,
         TRY_CAST(trunc(p.cantidad) AS INTEGER) AS quantity,
         CAST(p.event_ts AS DATE) AS date,
         p.total * (1 - c.sell_coin + r.exchange_rate * c.sell_coin) AS total,
         p.precio * (1 - c.sell_coin + r.exchange_rate * c.sell_coin) AS price,
         c.cost * (1 - c.buy_coin + r.exchange_rate * c.buy_coin) AS cost,
         p.cliente AS client_id, p.factura AS folio, p.almacen AS sale_storage_id, p.captured_at
  FROM invoice_time p
  JOIN product_catalog c ON c.product_id = p.articulo
  JOIN rates_clean r ON r.date = CAST(p.event_ts AS DATE)
  WHERE p.event_ts IS NOT NULL
    AND CAST(p.event_ts AS DATE) BETWEEN DATE '2020-12-31' AND DATE '2025-12-31'
    AND p.precio > 0 AND NOT isnan(p.precio)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY folio, product_id, date, client_id
                               ORDER BY captured_at, quantity, total NULLS FIRST, sale_storage_id NULLS FIRST) AS rn
  FROM conv
  WHERE quantity > 0 AND price > 0 AND NOT isnan(price) AND cost > 0 AND NOT isnan(cost)
)
SELECT product_id, description, quantity, date, total, price, cost, client_id, folio, sale_storage_id
FROM ranked WHERE rn = 1
