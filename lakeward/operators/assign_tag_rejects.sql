-- Tag assignment changes that were refused, with the first reason.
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
)
SELECT seq, reason FROM judged WHERE reason IS NOT NULL
