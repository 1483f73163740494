-- tokenize_words: DuckDB statement of what the query returns, over the raw tables.
WITH v AS (
  SELECT file_path, byte_offset, line FROM corpus_lines
  WHERE line IS NOT NULL AND left(string_split(file_path, '/')[-1], 1) NOT IN ('.', '_')
)
SELECT file_path, byte_offset, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS word
FROM (SELECT file_path, byte_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS ws FROM v)
