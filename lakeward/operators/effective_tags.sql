-- Tags in force on declared tables and their columns, columns inheriting table tags.
WITH tags AS (
  WITH last_delete AS (SELECT tag_key, max(seq) AS d FROM tag_changes WHERE op = 'DELETE' GROUP BY tag_key),
  live AS (SELECT c.* FROM tag_changes c LEFT JOIN last_delete l USING (tag_key) WHERE c.op = 'CREATE' AND (l.d IS NULL OR c.seq > l.d))
  SELECT DISTINCT tag_key, unnest(coalesce(tag_values, [])) AS tag_value FROM live
), changes AS (
  SELECT DISTINCT ON (seq) * FROM assignment_changes ORDER BY seq
), judged AS (
  SELECT c.*, CASE WHEN len(c.tag_values) = 1 THEN c.tag_values[1] END AS tag_value,
    CASE WHEN upper(c.resource_type) NOT IN ('TABLE', 'COLUMNS') THEN 'resource_type'
         WHEN coalesce(len(c.tag_values), 0) <> 1 THEN 'value_count'
         WHEN NOT EXISTS (SELECT 1 FROM tags t WHERE t.tag_key = c.tag_key AND t.tag_value = c.tag_values[1]) THEN 'undefined_tag'
    END AS reason
  FROM changes c
), assign_targets AS (
  SELECT seq, op, db, resource_name AS table_name, NULL::VARCHAR AS column_name, tag_key, tag_value
  FROM judged WHERE reason IS NULL AND upper(resource_type) = 'TABLE'
  UNION ALL
  SELECT seq, op, db, resource_name, unnest(coalesce(column_names, [])), tag_key, tag_value
  FROM judged WHERE reason IS NULL AND upper(resource_type) = 'COLUMNS'
), last_add AS (
  SELECT db, table_name, column_name, tag_key, arg_max(tag_value, seq) AS tag_value, max(seq) AS added
  FROM assign_targets WHERE op = 'ADD' GROUP BY ALL
), assigned AS (
  SELECT a.db, a.table_name, a.column_name, a.tag_key, a.tag_value FROM last_add a
  WHERE NOT EXISTS (SELECT 1 FROM assign_targets r WHERE r.op = 'REMOVE' AND r.db = a.db AND r.table_name = a.table_name
    AND r.column_name IS NOT DISTINCT FROM a.column_name AND r.tag_key = a.tag_key AND r.tag_value = a.tag_value
    AND r.seq > a.added)
), tables AS (SELECT DISTINCT db, table_name FROM table_specs),
table_tags AS (SELECT a.db, a.table_name, a.tag_key, a.tag_value FROM assigned a JOIN tables USING (db, table_name) WHERE a.column_name IS NULL),
cols AS (SELECT DISTINCT db, table_name, table_type, c.name AS column_name, CAST(c.pos - 1 AS INTEGER) AS position
         FROM (SELECT db, table_name, table_type, unnest(list_transform(columns, lambda x, i: {'name': x.name, 'pos': i})) AS c FROM table_specs)),
own AS (SELECT db, table_name, lower(column_name) AS lc, tag_key, min(tag_value) AS own_value FROM assigned WHERE column_name IS NOT NULL GROUP BY ALL),
col_rows AS (
  SELECT c.db, c.table_name, c.column_name, k.tag_key,
    coalesce(o.own_value, t.tag_value) AS tag_value, o.own_value IS NULL AS inherited
  FROM cols c
  JOIN (SELECT db, table_name, lc, tag_key FROM own UNION SELECT t.db, t.table_name, lower(c2.column_name), t.tag_key FROM table_tags t JOIN cols c2 USING (db, table_name)) k
    ON k.db = c.db AND k.table_name = c.table_name AND k.lc = lower(c.column_name)
  LEFT JOIN own o ON o.db = c.db AND o.table_name = c.table_name AND o.lc = lower(c.column_name) AND o.tag_key = k.tag_key
  LEFT JOIN table_tags t ON t.db = c.db AND t.table_name = c.table_name AND t.tag_key = k.tag_key
), effective AS (
  SELECT db, table_name, NULL::VARCHAR AS column_name, tag_key, tag_value, false AS inherited FROM table_tags
  UNION ALL SELECT DISTINCT * FROM col_rows
)
SELECT * FROM effective
