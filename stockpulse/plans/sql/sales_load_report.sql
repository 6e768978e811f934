-- needs: invoice_time rates_clean
WITH marked AS (
  SELECT CAST(i.captured_at AS DATE) AS load_date, i.captured_at, i.factura, i.articulo, i.cliente, i.total, i.almacen,
         CAST(i.event_ts AS DATE) AS date, TRY_CAST(trunc(i.cantidad) AS INTEGER) AS quantity,
         CASE WHEN i.event_ts IS NULL THEN 'unreadable_date'
              WHEN CAST(i.event_ts AS DATE) NOT BETWEEN DATE '2020-12-31' AND DATE '2025-12-31' THEN 'outside_window'
              WHEN c.product_id IS NULL THEN 'unknown_product'
              WHEN r.exchange_rate IS NULL THEN 'no_rate'
              WHEN COALESCE(i.precio, 0) <= 0 OR isnan(i.precio) OR COALESCE(i.precio * (1 - c.sell_coin + r.exchange_rate * c.sell_coin), 0) <= 0 THEN 'bad_price'
              WHEN COALESCE(TRY_CAST(trunc(i.cantidad) AS INTEGER), 0) <= 0 THEN 'bad_quantity'
              WHEN COALESCE(c.cost * (1 - c.buy_coin + r.exchange_rate * c.buy_coin), 0) <= 0 OR isnan(c.cost) THEN 'bad_cost'
              ELSE 'written' END AS outcome
  FROM invoice_time i
  LEFT JOIN product_catalog c ON c.product_id = i.articulo
  LEFT JOIN rates_clean r ON r.date = CAST(i.event_ts AS DATE)
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY outcome, factura, articulo, date, cliente ORDER BY captured_at, quantity, total NULLS FIRST, almacen NULLS FIRST) AS rn
  FROM marked
)
SELECT load_date, CASE WHEN outcome = 'written' AND rn > 1 THEN 'duplicate' ELSE outcome END AS outcome, count(*) AS lines
FROM numbered GROUP BY 1, 2
