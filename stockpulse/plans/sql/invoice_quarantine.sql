-- needs: invoice_time
SELECT articulo, cantidad, precio, total, factura, fecha, almacen, cliente, captured_at,
       CASE WHEN fecha IS NULL OR fecha = '' THEN 'missing_date' ELSE 'bad_date' END AS reason
FROM invoice_time WHERE event_ts IS NULL
