-- friend_pairs: DuckDB statement of what the query returns, over the raw tables.
WITH v AS (
  SELECT file_path, byte_offset, line FROM friend_lines
  WHERE line IS NOT NULL AND left(string_split(file_path, '/')[-1], 1) NOT IN ('.', '_')
), t AS (
  SELECT file_path, byte_offset, CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split_regex(rtrim(line, ' '), ' +') END AS t FROM v
), a AS (
  SELECT file_path, byte_offset, t[1] AS owner, t[2:] AS friends FROM t WHERE len(t) > 0
), sends AS (
  SELECT file_path, byte_offset, least(owner, f) AS u, greatest(owner, f) AS v
  FROM (SELECT file_path, byte_offset, owner, unnest(list_distinct(friends)) AS f FROM a)
), lists AS (
  SELECT file_path, byte_offset, unnest(list_distinct(friends)) AS x FROM a
), k AS (
  SELECT u, v, count(*) AS k FROM sends GROUP BY u, v
), hits AS (
  -- An id is common when every list the pair received holds it.
  SELECT s.u, s.v, l.x, count(*) AS c FROM sends s JOIN lists l USING (file_path, byte_offset) GROUP BY s.u, s.v, l.x
), mutual AS (
  SELECT k.u, k.v, coalesce(list_sort(list(h.x) FILTER (WHERE h.c = k.k)), []::VARCHAR[]) AS common
  FROM k LEFT JOIN hits h ON h.u = k.u AND h.v = k.v GROUP BY k.u, k.v
)
SELECT file_path, byte_offset, least(owner, f) AS u, greatest(owner, f) AS v, friends
FROM (SELECT file_path, byte_offset, owner, friends, unnest(list_distinct(friends)) AS f FROM a)
