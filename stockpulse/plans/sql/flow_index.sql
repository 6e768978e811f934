-- needs: series_mart
WITH last AS (SELECT branch, product_id, max(date) AS last_date FROM series_mart GROUP BY 1, 2),
m AS (
  SELECT s.branch, s.product_id, l.last_date,
         date_diff('month', date_trunc('month', s.date), date_trunc('month', l.last_date)) AS off,
         sum(s.quantity) AS u
  FROM series_mart s JOIN last l ON l.branch = s.branch AND l.product_id = s.product_id
  GROUP BY 1, 2, 3, 4
), q AS (
  SELECT branch, product_id, last_date,
         CAST(max(u) FILTER (WHERE off = 3) AS BIGINT) AS q0, CAST(max(u) FILTER (WHERE off = 2) AS BIGINT) AS q1,
         CAST(max(u) FILTER (WHERE off = 1) AS BIGINT) AS q2, CAST(max(u) FILTER (WHERE off = 0) AS BIGINT) AS q3
  FROM m WHERE off BETWEEN 0 AND 3 GROUP BY 1, 2, 3
), e AS (
  SELECT *, CAST(floor(8.4::DOUBLE * q3::DOUBLE) AS BIGINT) AS estimate FROM q
), l AS (
  SELECT *, list_filter([q0, q1, q2, estimate], lambda x: x IS NOT NULL) AS seq FROM e
)
SELECT branch, product_id, last_date, q0, q1, q2, q3, estimate,
       COALESCE(array_to_string(list_transform(range(1, len(seq)),
         lambda i: CASE WHEN seq[i + 1] > seq[i] THEN 'S' WHEN seq[i + 1] = seq[i] THEN 'E' ELSE 'B' END), ''), '') AS flow_code,
       CAST(date_diff('day', last_date, last_day(last_date)) AS INTEGER) AS remaining_days
FROM l
