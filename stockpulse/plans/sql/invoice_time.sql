-- needs:
SELECT *,
  CASE
    WHEN regexp_matches(fecha, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_strptime(fecha, '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_matches(fecha, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(fecha, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_matches(fecha, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(fecha, '%Y-%m-%d')
  END AS event_ts
FROM invoice_lines
