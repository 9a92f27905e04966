-- Monthly deliveries and distinct lines per layout and campus, re-deliveries included.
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
), per_delivery AS (
  SELECT delivery_id, count(DISTINCT line_no) AS lines FROM landed_lines GROUP BY delivery_id
)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', n.landed_at) AS DATE)) AS DATE) AS month, n.layout, n.campus_registered_code,
  CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(p.lines) AS BIGINT) AS lines
FROM named n JOIN per_delivery p USING (delivery_id) WHERE n.ok
GROUP BY ALL
