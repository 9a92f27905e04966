-- The tag vocabulary after replaying tag creates and deletes in seq order.
WITH last_delete AS (
  SELECT tag_key, max(seq) AS d FROM tag_changes WHERE op = 'DELETE' GROUP BY tag_key
), live AS (
  SELECT c.* FROM tag_changes c LEFT JOIN last_delete l USING (tag_key)
  WHERE c.op = 'CREATE' AND (l.d IS NULL OR c.seq > l.d)
), vals AS (
  SELECT tag_key, unnest(coalesce(tag_values, [])) AS tag_value FROM live
)
SELECT DISTINCT tag_key, tag_value FROM vals WHERE tag_value IS NOT NULL
UNION ALL
SELECT DISTINCT tag_key, NULL FROM live WHERE tag_key NOT IN (SELECT tag_key FROM vals WHERE tag_value IS NOT NULL)
