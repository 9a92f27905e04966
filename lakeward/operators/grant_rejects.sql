-- Grant changes that could not be applied, with the first reason.
WITH filters AS (
  SELECT db, table_name, filter_name, l.filter_expression, l.excluded_columns, l.seq AS defined_seq
  FROM (SELECT db, table_name, filter_name, arg_max({'op': op, 'filter_expression': filter_expression,
          'excluded_columns': excluded_columns, 'seq': seq}, seq) AS l
        FROM filter_changes GROUP BY ALL)
  WHERE l.op = 'CREATE'
), resolved AS (
  SELECT g.*, r.role, p.principal_id FROM grant_changes g,
  LATERAL (SELECT CASE WHEN g.grant_kind = 'TAG_MANAGEMENT' OR position('{env}' IN g.role_name) = 0 THEN g.role_name
       ELSE substr(g.role_name, 1, position('{env}' IN g.role_name) - 1) || g.env || substr(g.role_name, position('{env}' IN g.role_name) + 5) END AS role) r
  LEFT JOIN principals p ON p.role_name = r.role
)
SELECT seq, CASE
    WHEN principal_id IS NULL THEN 'unknown_role'
    WHEN grant_kind = 'FILTER' AND NOT EXISTS (SELECT 1 FROM filters f WHERE f.db = r.db AND f.table_name = r.table_name AND f.filter_name = r.filter_name) THEN 'unknown_filter'
    WHEN grant_kind = 'TABLE' AND NOT EXISTS (SELECT 1 FROM table_specs t WHERE t.db = r.db
      AND ((r.table_name IS NOT NULL AND t.table_name = r.table_name)
        OR (r.table_name IS NULL AND starts_with(t.table_name, coalesce(r.table_prefix, '')) AND suffix(t.table_name, coalesce(r.table_suffix, ''))))) THEN 'empty_selection'
  END AS reason
FROM resolved r
WHERE NOT (grant_kind = 'TAG_MANAGEMENT' AND env <> 'dev') AND reason IS NOT NULL
