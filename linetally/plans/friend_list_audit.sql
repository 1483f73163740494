-- friend_list_audit: DuckDB statement of what the query returns, over the raw tables.
WITH v AS (
  SELECT file_path, byte_offset, line FROM friend_lines
  WHERE line IS NOT NULL AND left(string_split(file_path, '/')[-1], 1) NOT IN ('.', '_')
), t AS (
  SELECT file_path, byte_offset, line, CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split_regex(rtrim(line, ' '), ' +') END AS t FROM v
), a AS (
  SELECT DISTINCT t[1] AS owner, list_sort(list_distinct(t[2:])) AS friends FROM t WHERE len(t) > 0
), l AS (
  SELECT DISTINCT owner, unnest(friends) AS friend FROM a
)
SELECT owner, friend, 'self' AS problem FROM l WHERE owner = friend
UNION ALL SELECT owner, friend, 'unknown' FROM l WHERE friend NOT IN (SELECT owner FROM a)
UNION ALL SELECT owner, friend, 'one_sided' FROM l WHERE owner <> friend AND friend IN (SELECT owner FROM a)
  AND NOT EXISTS (SELECT 1 FROM l b WHERE b.owner = l.friend AND b.friend = l.owner)
UNION ALL SELECT owner, friend, 'split' FROM l
  WHERE EXISTS (SELECT 1 FROM a WHERE a.owner = l.owner AND len(a.friends) > 0 AND NOT list_contains(a.friends, l.friend))
