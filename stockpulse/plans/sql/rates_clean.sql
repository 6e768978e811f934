-- needs:
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM range(DATE '2020-01-01', DATE '2026-01-10' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), known AS (
  SELECT days.date, COALESCE(h.exchange_rate, e.exchange_rate) AS r
  FROM days
  LEFT JOIN rates_history h ON h.date = days.date
  LEFT JOIN (SELECT date, exchange_rate FROM rates_extracted WHERE exchange_rate IS NOT NULL) e ON e.date = days.date
), filled AS (
  SELECT date,
         COALESCE(last_value(r IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(r IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
           AS exchange_rate
  FROM known
)
SELECT date, exchange_rate FROM filled WHERE exchange_rate IS NOT NULL
