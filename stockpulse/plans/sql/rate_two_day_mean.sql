-- needs: rates_clean
SELECT date, exchange_rate,
       avg(exchange_rate) OVER (ORDER BY date ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS mean2
FROM rates_clean
