-- Fields of every record line of every control file.
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM control_lines
), headers AS (
  SELECT file_name, len(string_split(t, '|')) AS n FROM lines WHERE line_no = 1
), body AS (
  SELECT l.*, h.n, string_split(t, '|') AS parts FROM lines l JOIN headers h USING (file_name)
  WHERE line_no > 1 AND t <> '' AND NOT starts_with(t, '#')
)
SELECT file_name, line_no, regexp_extract(file_name, 'control/(.*)_[^_]*$', 1) AS kind,
  list_transform(range(1, n + 1), lambda i: CASE WHEN i < n THEN parts[i] WHEN len(parts) >= n THEN array_to_string(parts[n:], '|') END) AS fields
FROM body
