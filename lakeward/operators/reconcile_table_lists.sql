-- Tables named on only one side of a tables/permissions document pair.
WITH docs AS (SELECT doc_id, kind, path, CAST(body AS JSON) AS j FROM config_docs WHERE json_valid(body)), stems AS (
  SELECT *, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '[.]json$', '') AS stem FROM docs
), names AS (
  SELECT DISTINCT stem, 'tables' AS side, (CASE WHEN json_type(json_extract(j, '$.athena_tables[' || pos || ']'), '$.table_name') = 'VARCHAR' THEN json_extract_string(json_extract(j, '$.athena_tables[' || pos || ']'), '$.table_name') END) AS table_name
  FROM (SELECT *, unnest(range(CAST(json_array_length(j, '$.athena_tables') AS BIGINT))) AS pos FROM stems
        WHERE kind = 'tables' AND json_type(j, '$.athena_tables') = 'ARRAY')
  UNION
  SELECT DISTINCT stem, 'permissions', (CASE WHEN json_type(json_extract(g, '$.table[' || tpos || ']'), '$.name') = 'VARCHAR' THEN json_extract_string(json_extract(g, '$.table[' || tpos || ']'), '$.name') END)
  FROM (SELECT stem, g, unnest(range(CAST(json_array_length(g, '$.table') AS BIGINT))) AS tpos
        FROM (SELECT stem, json_extract(j, '$.grants[' || gpos || ']') AS g
              FROM (SELECT *, unnest(range(CAST(json_array_length(j, '$.grants') AS BIGINT))) AS gpos FROM stems
                    WHERE kind = 'permissions' AND json_type(j, '$.grants') = 'ARRAY'))
        WHERE json_type(g, '$.table') = 'ARRAY')
), paired AS (
  SELECT stem FROM stems WHERE kind IN ('tables', 'permissions') GROUP BY stem HAVING count(DISTINCT kind) = 2
)
SELECT stem, table_name, max(side) AS side FROM names
WHERE table_name IS NOT NULL AND stem IN (SELECT stem FROM paired)
GROUP BY stem, table_name HAVING count(DISTINCT side) = 1
