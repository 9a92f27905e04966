-- Every violation of the table configuration schema: document, JSON pointer, rule, missing key.
WITH docs AS (
  SELECT doc_id, json_valid(body) AS ok, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM config_docs WHERE kind = 'tables'
)
SELECT doc_id, '' AS path, 'parse' AS rule, NULL AS detail FROM docs WHERE NOT ok
UNION ALL SELECT doc_id, '' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND NOT coalesce(json_type(j, '$') = 'OBJECT', false)
UNION ALL SELECT doc_id, '' AS path, 'required' AS rule, '_comment' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND NOT (json_type(j, '$._comment') IS NOT NULL)
UNION ALL SELECT doc_id, '' AS path, 'required' AS rule, 'database' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND NOT (json_type(j, '$.database') IS NOT NULL)
UNION ALL SELECT doc_id, '' AS path, 'required' AS rule, 'athena_tables' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND NOT (json_type(j, '$.athena_tables') IS NOT NULL)
UNION ALL SELECT doc_id, '' AS path, 'required' AS rule, 'folders' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND NOT (json_type(j, '$.folders') IS NOT NULL)
UNION ALL SELECT doc_id, '/_comment' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND (json_type(j, '$._comment') IS NOT NULL) AND NOT coalesce(json_type(j, '$._comment') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/database' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND (json_type(j, '$.database') IS NOT NULL) AND NOT coalesce(json_type(j, '$.database') = 'OBJECT', false)
UNION ALL SELECT doc_id, '/athena_tables' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND (json_type(j, '$.athena_tables') IS NOT NULL) AND NOT coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false)
UNION ALL SELECT doc_id, '/folders' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND (json_type(j, '$.folders') IS NOT NULL) AND NOT coalesce(json_type(j, '$.folders') = 'ARRAY', false)
UNION ALL SELECT doc_id, '/database' AS path, 'required' AS rule, 'name' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.database') = 'OBJECT', false) AND NOT (json_type(j, '$.database.name') IS NOT NULL)
UNION ALL SELECT doc_id, '/database' AS path, 'required' AS rule, 'include_env_suffix' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.database') = 'OBJECT', false) AND NOT (json_type(j, '$.database.include_env_suffix') IS NOT NULL)
UNION ALL SELECT doc_id, '/database' AS path, 'required' AS rule, 'description' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.database') = 'OBJECT', false) AND NOT (json_type(j, '$.database.description') IS NOT NULL)
UNION ALL SELECT doc_id, '/database' AS path, 'required' AS rule, 'classification' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.database') = 'OBJECT', false) AND NOT (json_type(j, '$.database.classification') IS NOT NULL)
UNION ALL SELECT doc_id, '/database' AS path, 'required' AS rule, 'owner' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.database') = 'OBJECT', false) AND NOT (json_type(j, '$.database.owner') IS NOT NULL)
UNION ALL SELECT doc_id, '/database/name' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.database') = 'OBJECT', false) AND (json_type(j, '$.database.name') IS NOT NULL) AND NOT coalesce(json_type(j, '$.database.name') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/database/include_env_suffix' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.database') = 'OBJECT', false) AND (json_type(j, '$.database.include_env_suffix') IS NOT NULL) AND NOT coalesce(json_type(j, '$.database.include_env_suffix') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/database/include_env_suffix' AS path, 'enum' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.database') = 'OBJECT', false) AND (json_type(j, '$.database.include_env_suffix') IS NOT NULL) AND NOT coalesce(coalesce(json_type(j, '$.database.include_env_suffix') = 'VARCHAR', false) AND json_extract_string(j, '$.database.include_env_suffix') IN ('true', 'false'), false)
UNION ALL SELECT doc_id, '/database/description' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.database') = 'OBJECT', false) AND (json_type(j, '$.database.description') IS NOT NULL) AND NOT coalesce(json_type(j, '$.database.description') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/database/classification' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.database') = 'OBJECT', false) AND (json_type(j, '$.database.classification') IS NOT NULL) AND NOT coalesce(json_type(j, '$.database.classification') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/database/owner' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.database') = 'OBJECT', false) AND (json_type(j, '$.database.owner') IS NOT NULL) AND NOT coalesce(json_type(j, '$.database.owner') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/database/location' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.database') = 'OBJECT', false) AND (json_type(j, '$.database.location') IS NOT NULL) AND NOT coalesce(json_type(j, '$.database.location') = 'OBJECT', false)
UNION ALL SELECT doc_id, '/database/location' AS path, 'required' AS rule, 's3_label' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.database') = 'OBJECT', false) AND coalesce(json_type(j, '$.database.location') = 'OBJECT', false) AND NOT (json_type(j, '$.database.location.s3_label') IS NOT NULL)
UNION ALL SELECT doc_id, '/database/location' AS path, 'required' AS rule, 's3_path' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.database') = 'OBJECT', false) AND coalesce(json_type(j, '$.database.location') = 'OBJECT', false) AND NOT (json_type(j, '$.database.location.s3_path') IS NOT NULL)
UNION ALL SELECT doc_id, '/database/location/s3_label' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.database') = 'OBJECT', false) AND coalesce(json_type(j, '$.database.location') = 'OBJECT', false) AND (json_type(j, '$.database.location.s3_label') IS NOT NULL) AND NOT coalesce(json_type(j, '$.database.location.s3_label') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/database/location/s3_path' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.database') = 'OBJECT', false) AND coalesce(json_type(j, '$.database.location') = 'OBJECT', false) AND (json_type(j, '$.database.location.s3_path') IS NOT NULL) AND NOT coalesce(json_type(j, '$.database.location.s3_path') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/athena_tables' AS path, 'minItems' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND json_array_length(j, '$.athena_tables') < 1
UNION ALL SELECT doc_id, '/athena_tables/0' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND (json_type(j, '$.athena_tables[0]') IS NOT NULL) AND NOT coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false)
UNION ALL SELECT doc_id, '/athena_tables/0' AS path, 'required' AS rule, 'table_name' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND NOT (json_type(j, '$.athena_tables[0].table_name') IS NOT NULL)
UNION ALL SELECT doc_id, '/athena_tables/0' AS path, 'required' AS rule, 'description' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND NOT (json_type(j, '$.athena_tables[0].description') IS NOT NULL)
UNION ALL SELECT doc_id, '/athena_tables/0' AS path, 'required' AS rule, 'script_name' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND NOT (json_type(j, '$.athena_tables[0].script_name') IS NOT NULL)
UNION ALL SELECT doc_id, '/athena_tables/0' AS path, 'required' AS rule, 'table_folder' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND NOT (json_type(j, '$.athena_tables[0].table_folder') IS NOT NULL)
UNION ALL SELECT doc_id, '/athena_tables/0' AS path, 'required' AS rule, 'sql_folder1' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND NOT (json_type(j, '$.athena_tables[0].sql_folder1') IS NOT NULL)
UNION ALL SELECT doc_id, '/athena_tables/0' AS path, 'required' AS rule, 'sql_folder2' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND NOT (json_type(j, '$.athena_tables[0].sql_folder2') IS NOT NULL)
UNION ALL SELECT doc_id, '/athena_tables/0' AS path, 'required' AS rule, 'temp_folder' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND NOT (json_type(j, '$.athena_tables[0].temp_folder') IS NOT NULL)
UNION ALL SELECT doc_id, '/athena_tables/0' AS path, 'required' AS rule, 'label' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND NOT (json_type(j, '$.athena_tables[0].label') IS NOT NULL)
UNION ALL SELECT doc_id, '/athena_tables/0' AS path, 'required' AS rule, 'location_dir' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND NOT (json_type(j, '$.athena_tables[0].location_dir') IS NOT NULL)
UNION ALL SELECT doc_id, '/athena_tables/0/table_name' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND (json_type(j, '$.athena_tables[0].table_name') IS NOT NULL) AND NOT coalesce(json_type(j, '$.athena_tables[0].table_name') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/athena_tables/0/description' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND (json_type(j, '$.athena_tables[0].description') IS NOT NULL) AND NOT coalesce(json_type(j, '$.athena_tables[0].description') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/athena_tables/0/script_name' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND (json_type(j, '$.athena_tables[0].script_name') IS NOT NULL) AND NOT coalesce(json_type(j, '$.athena_tables[0].script_name') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/athena_tables/0/table_folder' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND (json_type(j, '$.athena_tables[0].table_folder') IS NOT NULL) AND NOT coalesce(json_type(j, '$.athena_tables[0].table_folder') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/athena_tables/0/sql_folder1' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND (json_type(j, '$.athena_tables[0].sql_folder1') IS NOT NULL) AND NOT coalesce(json_type(j, '$.athena_tables[0].sql_folder1') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/athena_tables/0/sql_folder2' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND (json_type(j, '$.athena_tables[0].sql_folder2') IS NOT NULL) AND NOT coalesce(json_type(j, '$.athena_tables[0].sql_folder2') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/athena_tables/0/temp_folder' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND (json_type(j, '$.athena_tables[0].temp_folder') IS NOT NULL) AND NOT coalesce(json_type(j, '$.athena_tables[0].temp_folder') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/athena_tables/0/label' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND (json_type(j, '$.athena_tables[0].label') IS NOT NULL) AND NOT coalesce(json_type(j, '$.athena_tables[0].label') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/athena_tables/0/location_dir' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.athena_tables') = 'ARRAY', false) AND coalesce(json_type(j, '$.athena_tables[0]') = 'OBJECT', false) AND (json_type(j, '$.athena_tables[0].location_dir') IS NOT NULL) AND NOT coalesce(json_type(j, '$.athena_tables[0].location_dir') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/folders/0' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.folders') = 'ARRAY', false) AND (json_type(j, '$.folders[0]') IS NOT NULL) AND NOT coalesce(json_type(j, '$.folders[0]') = 'OBJECT', false)
UNION ALL SELECT doc_id, '/folders/0' AS path, 'required' AS rule, 'folder_name' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.folders') = 'ARRAY', false) AND coalesce(json_type(j, '$.folders[0]') = 'OBJECT', false) AND NOT (json_type(j, '$.folders[0].folder_name') IS NOT NULL)
UNION ALL SELECT doc_id, '/folders/0' AS path, 'required' AS rule, 'label' AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.folders') = 'ARRAY', false) AND coalesce(json_type(j, '$.folders[0]') = 'OBJECT', false) AND NOT (json_type(j, '$.folders[0].label') IS NOT NULL)
UNION ALL SELECT doc_id, '/folders/0/folder_name' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.folders') = 'ARRAY', false) AND coalesce(json_type(j, '$.folders[0]') = 'OBJECT', false) AND (json_type(j, '$.folders[0].folder_name') IS NOT NULL) AND NOT coalesce(json_type(j, '$.folders[0].folder_name') = 'VARCHAR', false)
UNION ALL SELECT doc_id, '/folders/0/label' AS path, 'type' AS rule, NULL AS detail FROM docs WHERE ok AND coalesce(json_type(j, '$') = 'OBJECT', false) AND coalesce(json_type(j, '$.folders') = 'ARRAY', false) AND coalesce(json_type(j, '$.folders[0]') = 'OBJECT', false) AND (json_type(j, '$.folders[0].label') IS NOT NULL) AND NOT coalesce(json_type(j, '$.folders[0].label') = 'VARCHAR', false)
