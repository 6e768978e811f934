-- needs:
WITH prior AS (
  SELECT exchange_rate FROM rates_extracted
  WHERE date < DATE '2026-01-11' AND exchange_rate IS NOT NULL
  ORDER BY date DESC LIMIT 2
), imputed AS (
  SELECT DATE '2026-01-11' AS date, avg(exchange_rate) AS exchange_rate,
         CASE WHEN count(*) >= 2 THEN 'average' ELSE 'previous_rate' END AS fallback
  FROM prior HAVING count(*) > 0
)
SELECT date, exchange_rate, fallback FROM rates_extracted
WHERE date NOT IN (SELECT date FROM imputed)
UNION ALL
SELECT date, exchange_rate, fallback FROM imputed
