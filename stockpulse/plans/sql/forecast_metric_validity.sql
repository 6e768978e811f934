-- needs: naive_forecast_metrics
SELECT * FROM (
  SELECT branch, product_id, 'mae' AS metric, mae AS value FROM naive_forecast_metrics
  UNION ALL SELECT branch, product_id, 'rmse', rmse FROM naive_forecast_metrics
  UNION ALL SELECT branch, product_id, 'da', da FROM naive_forecast_metrics
) WHERE value < 0
