-- needs: clean_sales rates_clean
WITH products AS (
  SELECT product_id, description, cost, buy_coin, sell_coin FROM legacy_products
  UNION ALL
  SELECT product_id, description, cost, buy_coin, sell_coin FROM product_catalog WHERE product_id NOT IN (SELECT product_id FROM legacy_products)
), dated AS (
  SELECT *, CAST(CASE
    WHEN regexp_matches(fecha, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_strptime(fecha, '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_matches(fecha, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(fecha, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_matches(fecha, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(fecha, '%Y-%m-%d') END AS DATE) AS date
  FROM legacy_invoice_lines
), rated AS (
  SELECT d.*, CASE WHEN d.date < DATE '2020-01-01'
    THEN (SELECT arg_max(l."Close", l."Date") FROM legacy_rates l WHERE l."Close" IS NOT NULL AND l."Date" <= d.date)
    ELSE r.exchange_rate END AS rate
  FROM dated d LEFT JOIN rates_clean r ON r.date = d.date
), conv AS (
  SELECT p.product_id, p.description, TRY_CAST(trunc(i.cantidad) AS INTEGER) AS quantity, i.date,
         i.total * (1 - p.sell_coin + i.rate * p.sell_coin) AS total, i.precio * (1 - p.sell_coin + i.rate * p.sell_coin) AS price,
         p.cost * (1 - p.buy_coin + i.rate * p.buy_coin) AS cost, i.cliente AS client_id, i.factura AS folio, i.almacen AS sale_storage_id, i.captured_at
  FROM rated i JOIN products p ON p.product_id = i.articulo WHERE i.rate IS NOT NULL AND i.precio > 0 AND NOT isnan(i.precio)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY folio, product_id, date, client_id ORDER BY captured_at, quantity, total NULLS FIRST, sale_storage_id NULLS FIRST) AS rn
  FROM conv WHERE quantity > 0 AND price > 0 AND cost > 0 AND NOT isnan(cost)
)
SELECT 'current' AS source, * FROM clean_sales
UNION ALL
SELECT 'legacy', product_id, description, quantity, date, total, price, cost, client_id, folio, sale_storage_id FROM ranked WHERE rn = 1
