-- Deliveries whose file name matches no layout, with their distinct line count.
WITH deliveries AS (
  SELECT delivery_id, max(file_name) AS file_name, max(landed_at) AS landed_at, count(DISTINCT line_no) AS line_count
  FROM landed_lines GROUP BY delivery_id
)
SELECT delivery_id, file_name, landed_at, line_count FROM deliveries
WHERE NOT regexp_matches(file_name, '^(3wk_[0-9]{4}_[1-4]_3_[0-9]{2}|eot_[0-9]{4}_[1-4]_E_[0-9]{2})_[0-9]+[.]txt$')
