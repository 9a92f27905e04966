-- One row per configured table with its database and storage location (env dev).
WITH docs AS (SELECT doc_id, kind, path, CAST(body AS JSON) AS j FROM config_docs WHERE json_valid(body)), items AS (
  SELECT doc_id, (CASE WHEN lower((CASE WHEN json_type(j, '$.database.include_env_suffix') = 'VARCHAR' THEN json_extract_string(j, '$.database.include_env_suffix') END)) = 'true' THEN (CASE WHEN json_type(j, '$.database.name') = 'VARCHAR' THEN json_extract_string(j, '$.database.name') END) || '_dev' ELSE (CASE WHEN json_type(j, '$.database.name') = 'VARCHAR' THEN json_extract_string(j, '$.database.name') END) END) AS db, pos, json_extract(j, '$.athena_tables[' || pos || ']') AS item
  FROM (SELECT *, unnest(range(CAST(json_array_length(j, '$.athena_tables') AS BIGINT))) AS pos
        FROM docs WHERE kind = 'tables' AND json_type(j, '$.athena_tables') = 'ARRAY')
), rows AS (
  SELECT doc_id, CAST(pos AS INTEGER) AS position, db, (CASE WHEN json_type(item, '$.table_name') = 'VARCHAR' THEN json_extract_string(item, '$.table_name') END) AS table_name,
    (CASE WHEN json_type(item, '$.label') = 'VARCHAR' THEN json_extract_string(item, '$.label') END) AS label, (CASE WHEN json_type(item, '$.location_dir') = 'VARCHAR' THEN json_extract_string(item, '$.location_dir') END) AS dir FROM items
)
SELECT r.doc_id, r.position, r.db, r.table_name, r.label, z.uri || r.dir || '/' || r.table_name AS location
FROM rows r LEFT JOIN (SELECT DISTINCT label, uri FROM zones WHERE env = 'dev') z ON r.label = z.label
