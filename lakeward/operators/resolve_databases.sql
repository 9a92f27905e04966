-- One row per table configuration document with its database.
WITH docs AS (SELECT doc_id, kind, path, CAST(body AS JSON) AS j FROM config_docs WHERE json_valid(body))
SELECT d.doc_id, (CASE WHEN lower((CASE WHEN json_type(d.j, '$.database.include_env_suffix') = 'VARCHAR' THEN json_extract_string(d.j, '$.database.include_env_suffix') END)) = 'true' THEN (CASE WHEN json_type(d.j, '$.database.name') = 'VARCHAR' THEN json_extract_string(d.j, '$.database.name') END) || '_dev' ELSE (CASE WHEN json_type(d.j, '$.database.name') = 'VARCHAR' THEN json_extract_string(d.j, '$.database.name') END) END) AS db,
  CASE WHEN json_type(d.j, '$.database.location') = 'OBJECT' THEN z.uri || (CASE WHEN json_type(d.j, '$.database.location.s3_path') = 'VARCHAR' THEN json_extract_string(d.j, '$.database.location.s3_path') END) || '/' END AS location,
  (CASE WHEN json_type(d.j, '$.database.description') = 'VARCHAR' THEN json_extract_string(d.j, '$.database.description') END) AS description, (CASE WHEN json_type(d.j, '$.database.classification') = 'VARCHAR' THEN json_extract_string(d.j, '$.database.classification') END) AS classification,
  (CASE WHEN json_type(d.j, '$.database.owner') = 'VARCHAR' THEN json_extract_string(d.j, '$.database.owner') END) AS owner
FROM docs d LEFT JOIN (SELECT DISTINCT label, uri FROM zones WHERE env = 'dev') z
  ON z.label = (CASE WHEN json_type(d.j, '$.database.location.s3_label') = 'VARCHAR' THEN json_extract_string(d.j, '$.database.location.s3_label') END)
WHERE d.kind = 'tables' AND json_type(d.j, '$.database') = 'OBJECT'
