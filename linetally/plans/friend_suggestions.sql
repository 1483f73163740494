-- friend_suggestions: DuckDB statement of what the query returns, over the raw tables.
WITH v AS (
  SELECT file_path, byte_offset, line FROM friend_lines
  WHERE line IS NOT NULL AND left(string_split(file_path, '/')[-1], 1) NOT IN ('.', '_')
), t AS (
  SELECT file_path, byte_offset, line, CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split_regex(rtrim(line, ' '), ' +') END AS t FROM v
), a AS (
  SELECT t[1] AS owner, t[2:] AS friends FROM t WHERE len(t) > 0
), listed AS (
  SELECT DISTINCT owner, unnest(friends) AS f FROM a
), e AS (
  -- Friends from both sides, among owners of lines.
  SELECT owner AS x, f AS y FROM listed WHERE owner <> f AND f IN (SELECT owner FROM a)
  UNION SELECT f, owner FROM listed WHERE owner <> f AND f IN (SELECT owner FROM a)
), c AS (
  SELECT p.x AS u, q.y AS s, count(*) AS common FROM e p JOIN e q ON p.y = q.x
  WHERE p.x <> q.y AND NOT EXISTS (SELECT 1 FROM e WHERE e.x = p.x AND e.y = q.y) GROUP BY u, s
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY u ORDER BY common DESC, s) AS rank FROM c
)
SELECT u AS user, s AS suggested, common, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
