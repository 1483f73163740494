-- text_word_counts: DuckDB statement of what the query returns, over the raw tables.
WITH v AS (
  SELECT file_path, byte_offset, line FROM corpus_lines
  WHERE line IS NOT NULL AND left(string_split(file_path, '/')[-1], 1) NOT IN ('.', '_')
)
SELECT word || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM v) GROUP BY word
