-- needs: series_mart
WITH m AS (
  SELECT branch, product_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(sum(quantity) AS BIGINT) AS units, day(last_day(min(date))) AS days
  FROM series_mart GROUP BY 1, 2, 3, 4
)
SELECT branch, product_id, year, month, units, units / days AS daily_velocity, units * 7 / days AS weekly_velocity FROM m
