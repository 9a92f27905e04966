-- Data-cell-access control lines under the pipe, backslash-escape, NULL-marker dialect.
WITH lines AS (
  SELECT file_name, line_no,
    string_split(replace(replace(line, '\\', chr(1)), '\|', chr(2)), '|') AS parts
  FROM control_lines WHERE starts_with(file_name, 'control/data_cell_access_') AND line_no > 1
), fields AS (
  SELECT file_name, line_no, list_transform(range(1, 7), lambda i: CASE WHEN parts[i] = 'NULL' THEN NULL ELSE
    replace(replace(regexp_replace(parts[i], '\\(.)', '\1', 'g'), chr(1), '\'), chr(2), '|') END) AS f
  FROM lines
)
SELECT file_name, line_no, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4, f[5] AS f5, f[6] AS f6 FROM fields
