-- input_intake: DuckDB statement of what the query returns, over the raw tables.
WITH rows AS (
  FROM access_log_lines UNION ALL FROM corpus_lines UNION ALL FROM purchase_lines UNION ALL FROM friend_lines
), l AS (
  SELECT file_path AS path, byte_offset AS o, max(line) AS line, count(*) AS n FROM rows GROUP BY ALL
), e AS (
  SELECT l.*, size_bytes, coalesce(lead(o) OVER (PARTITION BY l.path ORDER BY o), size_bytes) AS next,
    row_number() OVER (PARTITION BY l.path ORDER BY o) AS place
  FROM l LEFT JOIN input_files f ON f.path = l.path
), s AS (
  SELECT path, count(*) AS lines, sum(n - 1) AS repeats, count(*) FILTER (line IS NULL) AS undecoded,
    bool_and(CASE WHEN line IS NULL THEN o <= next ELSE o + strlen(line) + 1 = next END AND (place > 1 OR o = 0)) AS filled,
    list({'o': o, 'line': line} ORDER BY o) AS content
  FROM e GROUP BY path
), j AS (
  SELECT path, coalesce(lines, 0) AS lines, coalesce(repeats, 0) AS repeats, coalesce(undecoded, 0) AS undecoded, content, modified_at,
    CASE WHEN left(string_split(path, '/')[-1], 1) IN ('.', '_') THEN 'hidden' WHEN size_bytes IS NULL THEN 'unlisted'
      WHEN NOT coalesce(filled, size_bytes = 0) THEN 'incomplete' END AS held
  FROM input_files FULL JOIN s USING (path)
), c AS (
  SELECT *, first_value(path) OVER (PARTITION BY held, content ORDER BY modified_at, path) AS first FROM j
)
SELECT path, CAST(lines AS BIGINT) AS lines, CAST(repeats AS BIGINT) AS repeats, CAST(undecoded AS BIGINT) AS undecoded,
  CASE WHEN held IS NOT NULL THEN held WHEN lines > 0 AND first <> path THEN 'copy' ELSE 'accepted' END AS verdict,
  CASE WHEN held IS NULL AND lines > 0 AND first <> path THEN first END AS copy_of
FROM c
