-- needs:
SELECT *,
  CAST(CASE
    WHEN regexp_matches(fechaRegistro, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(fechaRegistro, '%Y-%m-%d')
    WHEN regexp_matches(fechaRegistro, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$')
      THEN try_strptime(fechaRegistro, '%Y-%m-%dT%H:%M:%S.%gZ')
    WHEN regexp_matches(fechaRegistro, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
      THEN try_strptime(fechaRegistro, '%Y-%m-%d %H:%M:%S')
  END AS DATE) AS capture_date
FROM existence_history
