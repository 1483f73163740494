-- next_item_hit_rate: DuckDB statement of what the query returns, over the raw tables.
WITH v AS (
  SELECT file_path, byte_offset, line FROM purchase_lines
  WHERE line IS NOT NULL AND left(string_split(file_path, '/')[-1], 1) NOT IN ('.', '_')
), t AS (
  SELECT file_path, byte_offset, line, CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split_regex(rtrim(line, ' '), ' +') END AS t FROM v
), s AS (SELECT file_path, byte_offset, t[:-2] AS items, t[-1] AS next FROM t WHERE len(t) > 1
), h AS (SELECT *, items[-1] AS last FROM s WHERE NOT list_contains(items, next)), pos AS (
  SELECT file_path, byte_offset, generate_subscripts(items, 1) AS i, unnest(items) AS item FROM s
), nx AS (
  SELECT *, lead(i) OVER (PARTITION BY file_path, byte_offset, item ORDER BY i) AS next_i FROM pos
), counts AS (
  -- Literal window: every later position before the next occurrence of u.
  SELECT a.item AS u, b.item AS v, count(*) AS n
  FROM nx a JOIN pos b
    ON a.file_path = b.file_path AND a.byte_offset = b.byte_offset
   AND b.i > a.i AND (a.next_i IS NULL OR b.i < a.next_i)
  GROUP BY u, v
), ranked AS (
  SELECT h.file_path, h.byte_offset, h.last, c.v, c.n,
         row_number() OVER (PARTITION BY h.file_path, h.byte_offset ORDER BY c.n DESC, c.v) AS rank
  FROM h JOIN counts c ON c.u = h.last AND NOT list_contains(h.items, c.v)
)
SELECT h.last AS u, count(*) AS tests, count(r.v) AS hits, count(r.v) / count(*) AS hit_rate
FROM h LEFT JOIN ranked r ON r.file_path = h.file_path AND r.byte_offset = h.byte_offset AND r.v = h.next AND r.rank <= 10
GROUP BY u
