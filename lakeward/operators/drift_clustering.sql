-- Declared external tables and whether their live clustering drifted.
WITH pairs AS (
  SELECT d.db, d.table_name, d.table_type AS d_type, l.table_type AS l_type, l.db IS NOT NULL AS l_exists,
    list_transform(coalesce(d.columns, []), lambda f: {'n': lower(regexp_replace(f.name, ' +', ' ', 'g')), 't': lower(regexp_replace(f.type, ' +', ' ', 'g')), 'c': coalesce(lower(regexp_replace(f.comment, ' +', ' ', 'g')), '')}) IS DISTINCT FROM list_transform(coalesce(l.columns, []), lambda f: {'n': lower(regexp_replace(f.name, ' +', ' ', 'g')), 't': lower(regexp_replace(f.type, ' +', ' ', 'g')), 'c': coalesce(lower(regexp_replace(f.comment, ' +', ' ', 'g')), '')}) AS columns,
    coalesce(trim(lower(regexp_replace(d.comment, ' +', ' ', 'g'))), '') <> coalesce(trim(lower(regexp_replace(l.comment, ' +', ' ', 'g'))), '') AS comment,
    list_transform(coalesce(d.partition_keys, []), lambda f: {'n': lower(regexp_replace(f.name, ' +', ' ', 'g')), 't': lower(regexp_replace(f.type, ' +', ' ', 'g')), 'c': coalesce(lower(regexp_replace(f.comment, ' +', ' ', 'g')), '')}) IS DISTINCT FROM list_transform(coalesce(l.partition_keys, []), lambda f: {'n': lower(regexp_replace(f.name, ' +', ' ', 'g')), 't': lower(regexp_replace(f.type, ' +', ' ', 'g')), 'c': coalesce(lower(regexp_replace(f.comment, ' +', ' ', 'g')), '')}) AS partitioning,
    (list_transform(coalesce(d.bucket_columns, []), lambda x: lower(x)) IS DISTINCT FROM list_transform(coalesce(l.bucket_columns, []), lambda x: lower(x)))
      OR ((len(coalesce(d.bucket_columns, [])) > 0 OR len(coalesce(l.bucket_columns, [])) > 0) AND d.num_buckets IS DISTINCT FROM l.num_buckets) AS clustering,
    CASE WHEN d.row_format_kind IS NULL THEN NOT coalesce(starts_with(l.serde, 'org.apache.'), false)
         WHEN lower(d.row_format_kind) = 'serde' THEN (lower(d.serde) IS DISTINCT FROM lower(l.serde))
              OR (d.serde_params IS NOT NULL AND list_sort(map_entries((CASE WHEN map_contains(coalesce(l.serde_params, MAP {}), 'serialization.format') AND NOT coalesce(map_contains(d.serde_params, 'serialization.format'), false) THEN map_concat(d.serde_params, MAP {'serialization.format': '1'}) ELSE d.serde_params END))) IS DISTINCT FROM list_sort(map_entries(coalesce(l.serde_params, MAP {}))))
         ELSE false END AS serde,
    CASE WHEN coalesce(lower(d.row_format_kind) = 'delimited', false)
         THEN ((map_extract_value(d.serde_params, 'field.delim') IS DISTINCT FROM map_extract_value(l.serde_params, 'field.delim')) OR (map_extract_value(d.serde_params, 'escape.delim') IS DISTINCT FROM map_extract_value(l.serde_params, 'escape.delim')) OR (coalesce(map_extract_value(d.serde_params, 'collection.delim'), map_extract_value(d.serde_params, 'colelction.delim')) IS DISTINCT FROM coalesce(map_extract_value(l.serde_params, 'collection.delim'), map_extract_value(l.serde_params, 'colelction.delim'))) OR (map_extract_value(d.serde_params, 'mapkey.delim') IS DISTINCT FROM map_extract_value(l.serde_params, 'mapkey.delim')) OR (map_extract_value(d.serde_params, 'line.delim') IS DISTINCT FROM map_extract_value(l.serde_params, 'line.delim')) OR (map_extract_value(d.serde_params, 'serialization.null.format') IS DISTINCT FROM map_extract_value(l.serde_params, 'serialization.null.format'))) OR (NOT (map_extract_value(d.serde_params, 'field.delim') IS NOT NULL OR map_extract_value(d.serde_params, 'escape.delim') IS NOT NULL OR coalesce(map_extract_value(d.serde_params, 'collection.delim'), map_extract_value(d.serde_params, 'colelction.delim')) IS NOT NULL OR map_extract_value(d.serde_params, 'mapkey.delim') IS NOT NULL OR map_extract_value(d.serde_params, 'line.delim') IS NOT NULL OR map_extract_value(d.serde_params, 'serialization.null.format') IS NOT NULL) AND NOT coalesce(map_extract_value(l.serde_params, 'serialization.format') = '1', false))
         ELSE (map_extract_value(l.serde_params, 'field.delim') IS NOT NULL OR map_extract_value(l.serde_params, 'escape.delim') IS NOT NULL OR coalesce(map_extract_value(l.serde_params, 'collection.delim'), map_extract_value(l.serde_params, 'colelction.delim')) IS NOT NULL OR map_extract_value(l.serde_params, 'mapkey.delim') IS NOT NULL OR map_extract_value(l.serde_params, 'line.delim') IS NOT NULL OR map_extract_value(l.serde_params, 'serialization.null.format') IS NOT NULL) END AS delimiters,
    CASE WHEN d.stored_as IS NOT NULL AND upper(d.stored_as) NOT IN ('TEXTFILE', 'SEQUENCEFILE', 'RCFILE', 'ORC', 'PARQUET', 'AVRO') THEN 'unknown format' END AS file_format_error,
    CASE WHEN d.stored_as IS NOT NULL AND upper(d.stored_as) NOT IN ('TEXTFILE', 'SEQUENCEFILE', 'RCFILE', 'ORC', 'PARQUET', 'AVRO') THEN NULL ELSE
      (coalesce(CASE upper(d.stored_as) WHEN 'TEXTFILE' THEN 'org.apache.hadoop.mapred.TextInputFormat' WHEN 'SEQUENCEFILE' THEN 'org.apache.hadoop.mapred.SequenceFileInputFormat' WHEN 'RCFILE' THEN 'org.apache.hadoop.hive.ql.io.RCFileInputFormat' WHEN 'ORC' THEN 'org.apache.hadoop.hive.ql.io.orc.OrcInputFormat' WHEN 'PARQUET' THEN 'org.apache.hadoop.hive.ql.io.parquet.MapredParquetInputFormat' WHEN 'AVRO' THEN 'org.apache.hadoop.hive.ql.io.avro.AvroContainerInputFormat' END, d.input_format, 'org.apache.hadoop.mapred.TextInputFormat') IS DISTINCT FROM l.input_format)
      OR (d.output_format IS NOT NULL AND d.output_format IS DISTINCT FROM l.output_format) END AS file_format,
    CASE WHEN d.location IS NULL THEN 'missing location' END AS location_error,
    CASE WHEN d.location IS NULL THEN NULL ELSE regexp_replace(d.location, '/+$', '') IS DISTINCT FROM regexp_replace(l.location, '/+$', '') END AS location,
    list_sort(list_filter(list_transform(map_entries(coalesce(d.properties, MAP {})), lambda e: {'k': lower(e.key), 'v': lower(e.value)}), lambda e: list_contains(['classification', 'has_encrypted_data', 'orc.compress', 'parquet.compress', 'write.compression', 'skip.header.line.count', 'storage.location.template'], e.k) OR starts_with(e.k, 'projection.'))) IS DISTINCT FROM list_sort(list_filter(list_transform(map_entries(coalesce(l.properties, MAP {})), lambda e: {'k': lower(e.key), 'v': lower(e.value)}), lambda e: list_contains(['classification', 'has_encrypted_data', 'orc.compress', 'parquet.compress', 'write.compression', 'skip.header.line.count', 'storage.location.template'], e.k) OR starts_with(e.k, 'projection.'))) AS properties
  FROM (SELECT DISTINCT ON (db, table_name) * FROM table_specs) d
  LEFT JOIN (SELECT DISTINCT ON (db, table_name) * FROM catalog_tables) l ON d.db = l.db AND d.table_name = l.table_name
)
SELECT db, table_name, clustering AS drifted FROM pairs WHERE d_type = 'EXTERNAL_TABLE' AND l_exists AND l_type <> 'VIRTUAL_VIEW'
