-- Deliveries landing more than 180 days after the first delivery of their partition.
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
), dated AS (
  SELECT *, min(landed_at) OVER (PARTITION BY layout, year_registered, term_registered_code, record_type, campus_registered_code) AS partition_first_at
  FROM named WHERE ok
)
SELECT delivery_id, file_name, landed_at, partition_first_at,
  CAST(floor((epoch_us(landed_at) - epoch_us(partition_first_at)) / 86400000000.0) AS BIGINT) AS days_late,
  year_registered, term_registered_code, record_type, campus_registered_code
FROM dated WHERE epoch_us(landed_at) - epoch_us(partition_first_at) > 180 * 86400000000
