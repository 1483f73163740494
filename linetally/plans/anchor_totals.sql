-- anchor_totals: DuckDB statement of what the query returns, over the raw tables.
WITH v AS (
  SELECT file_path, byte_offset, line FROM purchase_lines
  WHERE line IS NOT NULL AND left(string_split(file_path, '/')[-1], 1) NOT IN ('.', '_')
), s AS (
  SELECT file_path, byte_offset, CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split_regex(rtrim(line, ' '), ' +') END AS items FROM v
), pos AS (
  SELECT file_path, byte_offset, generate_subscripts(items, 1) AS i, unnest(items) AS item FROM s
), nx AS (
  SELECT *, lead(i) OVER (PARTITION BY file_path, byte_offset, item ORDER BY i) AS next_i FROM pos
), pairs AS (
  -- Literal window: every later position before the next occurrence of u.
  SELECT a.file_path, a.byte_offset, a.item AS u, b.item AS v
  FROM nx a JOIN pos b
    ON a.file_path = b.file_path AND a.byte_offset = b.byte_offset
   AND b.i > a.i AND (a.next_i IS NULL OR b.i < a.next_i)
), counts AS (
  SELECT u, v, CAST(count(*) AS BIGINT) AS n FROM pairs GROUP BY u, v
), shares AS (
  SELECT u, v, n, CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY u) AS DOUBLE) AS freq FROM counts
), anchors AS (
  SELECT DISTINCT item AS u FROM pos p
  WHERE EXISTS (SELECT 1 FROM pos q WHERE q.file_path = p.file_path AND q.byte_offset = p.byte_offset AND q.i > p.i)
)
SELECT u, CAST(sum(n) AS BIGINT) AS total FROM counts GROUP BY u
