-- needs: inventory_window
WITH d AS (SELECT branch, date, CAST(sum(stock) AS BIGINT) AS daily_stock FROM inventory_window GROUP BY 1, 2),
c AS (
  SELECT branch, date, daily_stock,
         CAST(COALESCE(daily_stock - lag(daily_stock) OVER (PARTITION BY branch ORDER BY date), 0) AS BIGINT) AS change
  FROM d
)
SELECT branch, date, daily_stock, change, CAST(greatest(change, 0) AS BIGINT) AS supplied FROM c
