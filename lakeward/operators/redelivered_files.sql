-- Well-formed files landed more than once: current delivery and lines changed since the previous one.
WITH deliveries AS (
  SELECT delivery_id, max(file_name) AS file_name, max(landed_at) AS landed_at
  FROM landed_lines GROUP BY delivery_id
), named AS (
  SELECT *,
    regexp_matches(file_name, '^(3wk_[0-9]{4}_[1-4]_3_[0-9]{2}|eot_[0-9]{4}_[1-4]_E_[0-9]{2})_[0-9]+[.]txt$') AS ok,
    regexp_extract(file_name, '^([a-z0-9]+)_', 1) AS layout,
    regexp_extract(file_name, '^[a-z0-9]+_([0-9]{4})_', 1) AS year_registered,
    regexp_extract(file_name, '^[a-z0-9]+_[0-9]{4}_([1-4])_', 1) AS term_registered_code,
    regexp_extract(file_name, '^[a-z0-9]+_[0-9]{4}_[1-4]_([3E])_', 1) AS record_type,
    regexp_extract(file_name, '^[a-z0-9]+_[0-9]{4}_[1-4]_[3E]_([0-9]{2})_', 1) AS campus_registered_code
  FROM deliveries
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) AS rk,
         count(*) OVER (PARTITION BY file_name) AS n
  FROM named WHERE ok
), pair AS (
  SELECT r.file_name, r.rk, l.line_no, any_value(l.line) AS line
  FROM ranked r JOIN landed_lines l ON l.delivery_id = r.delivery_id
  WHERE r.n >= 2 AND r.rk <= 2 GROUP BY r.file_name, r.rk, l.line_no
), per_line AS (
  SELECT coalesce(c.file_name, p.file_name) AS file_name, c.line_no IS NOT NULL AS in_cur,
         NOT (c.line_no IS NOT NULL AND p.line_no IS NOT NULL AND c.line = p.line) AS changed
  FROM (SELECT * FROM pair WHERE rk = 1) c FULL JOIN (SELECT * FROM pair WHERE rk = 2) p
    ON c.file_name = p.file_name AND c.line_no = p.line_no
)
SELECT r.file_name, CAST(r.n AS BIGINT) AS deliveries,
  (SELECT min(landed_at) FROM ranked x WHERE x.file_name = r.file_name) AS first_landed_at,
  r.landed_at AS last_landed_at, r.delivery_id AS current_delivery_id,
  CAST((SELECT count(*) FILTER (WHERE in_cur) FROM per_line pl WHERE pl.file_name = r.file_name) AS BIGINT) AS current_lines,
  CAST((SELECT count(*) FILTER (WHERE changed) FROM per_line pl WHERE pl.file_name = r.file_name) AS BIGINT) AS changed_lines
FROM ranked r WHERE r.n >= 2 AND r.rk = 1
