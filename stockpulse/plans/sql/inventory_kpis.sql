-- needs: supplied_stock
SELECT branch, max(date) AS latest_date, CAST(arg_max(daily_stock, date) AS BIGINT) AS stock_latest,
       CAST(sum(supplied) AS BIGINT) AS supplied
FROM supplied_stock GROUP BY branch
