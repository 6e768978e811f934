-- needs: invoice_time
SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS late_lines FROM invoice_time
WHERE CAST(captured_at AS TIMESTAMP) > event_ts + INTERVAL 30 DAY GROUP BY 1
