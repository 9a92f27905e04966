-- Who holds which permissions on reg_processing_u00001.advisor_note_00001.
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
), targets AS (
  SELECT seq, op, principal_id, role, grant_kind, array_to_string(list_transform(list_sort(list_transform(coalesce(tag_expr, []), lambda t: {'key': t.key, 'vals': array_to_string(list_sort(list_distinct(coalesce(t.values, []))), ',')})), lambda t: t.key || '=' || t.vals), ';') AS resource, permissions, permissions_with_grant
  FROM resolved WHERE principal_id IS NOT NULL AND grant_kind = 'TAG'
  UNION ALL
  SELECT seq, op, principal_id, role, grant_kind, array_to_string(list_transform(list_sort(list_transform(coalesce(tag_expr, []), lambda t: {'key': t.key, 'vals': array_to_string(list_sort(list_distinct(coalesce(t.values, []))), ',')})), lambda t: t.key || '=' || t.vals), ';'), permissions, permissions_with_grant
  FROM resolved WHERE principal_id IS NOT NULL AND grant_kind = 'TAG_MANAGEMENT' AND env = 'dev'
  UNION ALL
  SELECT r.seq, r.op, r.principal_id, r.role, r.grant_kind, r.db || '.' || r.table_name || '.' || r.filter_name, r.permissions, r.permissions_with_grant
  FROM resolved r JOIN filters f ON f.db = r.db AND f.table_name = r.table_name AND f.filter_name = r.filter_name
  WHERE r.principal_id IS NOT NULL AND r.grant_kind = 'FILTER'
  UNION ALL
  SELECT r.seq, r.op, r.principal_id, r.role, r.grant_kind, t.db || '.' || t.table_name, r.permissions, r.permissions_with_grant
  FROM resolved r JOIN (SELECT DISTINCT db, table_name FROM table_specs) t ON t.db = r.db
   AND ((r.table_name IS NOT NULL AND t.table_name = r.table_name)
     OR (r.table_name IS NULL AND starts_with(t.table_name, coalesce(r.table_prefix, '')) AND suffix(t.table_name, coalesce(r.table_suffix, ''))))
  WHERE r.principal_id IS NOT NULL AND r.grant_kind = 'TABLE'
  UNION ALL
  SELECT seq, op, principal_id, role, grant_kind, regexp_replace(replace(location, '{env}', env), '/+$', ''), permissions, permissions_with_grant
  FROM resolved WHERE principal_id IS NOT NULL AND grant_kind = 'LOCATION'
), events AS (
  SELECT seq, principal_id, role, grant_kind, resource, p AS permission,
    CASE WHEN op = 'GRANT' AND list_contains(coalesce(permissions_with_grant, []), p) THEN 'GO' WHEN op = 'GRANT' THEN 'G' ELSE 'R' END AS event
  FROM (SELECT *, unnest(list_distinct(coalesce(permissions, []))) AS p FROM targets)
  UNION ALL
  SELECT seq, principal_id, role, grant_kind, resource, p, 'RO'
  FROM (SELECT *, unnest(list_distinct(coalesce(permissions_with_grant, []))) AS p FROM targets WHERE op = 'REVOKE')
  WHERE NOT list_contains(coalesce(permissions, []), p)
), state AS (
  SELECT principal_id, max(role) AS role, grant_kind, resource, permission,
    arg_max(event, seq) FILTER (WHERE event IN ('G', 'GO', 'R')) AS hold,
    arg_max(event, seq) FILTER (WHERE event IN ('GO', 'R', 'RO')) AS opt
  FROM events GROUP BY principal_id, grant_kind, resource, permission
), grants AS (
  SELECT principal_id, role, grant_kind, resource, permission, coalesce(opt = 'GO', false) AS grantable
  FROM state WHERE hold IN ('G', 'GO')
), tagdefs AS (
  WITH last_delete AS (SELECT tag_key, max(seq) AS d FROM tag_changes WHERE op = 'DELETE' GROUP BY tag_key),
  live AS (SELECT c.* FROM tag_changes c LEFT JOIN last_delete l USING (tag_key) WHERE c.op = 'CREATE' AND (l.d IS NULL OR c.seq > l.d))
  SELECT DISTINCT tag_key, unnest(coalesce(tag_values, [])) AS tag_value FROM live
), changes AS (
  SELECT DISTINCT ON (seq) * FROM assignment_changes ORDER BY seq
), judged AS (
  SELECT c.*, CASE WHEN len(c.tag_values) = 1 THEN c.tag_values[1] END AS tag_value,
    CASE WHEN upper(c.resource_type) NOT IN ('TABLE', 'COLUMNS') THEN 'resource_type'
         WHEN coalesce(len(c.tag_values), 0) <> 1 THEN 'value_count'
         WHEN NOT EXISTS (SELECT 1 FROM tagdefs t WHERE t.tag_key = c.tag_key AND t.tag_value = c.tag_values[1]) THEN 'undefined_tag'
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
), tag_grants AS (
  SELECT g.principal_id, g.permission, g.grantable, g.resource, t.key AS tag_key, unnest(t.values) AS tag_value,
    len(list_distinct(x.tag_expr)) AS n, t AS term
  FROM grants g JOIN (SELECT DISTINCT ON (resource) resource, tag_expr FROM (
      SELECT array_to_string(list_transform(list_sort(list_transform(coalesce(tag_expr, []), lambda t: {'key': t.key, 'vals': array_to_string(list_sort(list_distinct(coalesce(t.values, []))), ',')})), lambda t: t.key || '=' || t.vals), ';') AS resource, tag_expr FROM grant_changes WHERE grant_kind = 'TAG')) x ON x.resource = g.resource,
  LATERAL (SELECT unnest(x.tag_expr) AS t)
  WHERE g.grant_kind = 'TAG'
), tag_paths AS (
  SELECT a.db, a.table_name, tg.principal_id, tg.permission, tg.grantable, 'TAG' AS via
  FROM (SELECT DISTINCT principal_id, permission, grantable, resource, tag_key, tag_value, n, term FROM tag_grants) tg
  JOIN assigned a ON a.column_name IS NULL AND a.tag_key = tg.tag_key AND a.tag_value = tg.tag_value
  GROUP BY a.db, a.table_name, tg.principal_id, tg.permission, tg.grantable, tg.resource, tg.n
  HAVING count(DISTINCT tg.term) = tg.n
), direct AS (
  SELECT split_part(resource, '.', 1) AS db, split_part(resource, '.', 2) AS table_name, principal_id, permission, grantable, grant_kind AS via
  FROM grants WHERE grant_kind IN ('TABLE', 'FILTER')
), matrix AS (
  SELECT p.db, p.table_name, p.principal_id, p.permission, bool_or(p.grantable) AS grantable, list_sort(list_distinct(list(p.via))) AS via
  FROM (SELECT * FROM direct UNION ALL SELECT * FROM tag_paths) p
  WHERE EXISTS (SELECT 1 FROM table_specs s WHERE s.db = p.db AND s.table_name = p.table_name)
  GROUP BY ALL
)
SELECT * FROM matrix WHERE db = 'reg_processing_u00001' AND table_name = 'advisor_note_00001'
