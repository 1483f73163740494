-- parse_sequences: DuckDB statement of what the query returns, over the raw tables.
WITH v AS (
  SELECT file_path, byte_offset, line FROM purchase_lines
  WHERE line IS NOT NULL AND left(string_split(file_path, '/')[-1], 1) NOT IN ('.', '_')
), s AS (SELECT file_path, byte_offset, CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split_regex(rtrim(line, ' '), ' +') END AS items FROM v)
SELECT file_path, byte_offset, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos, unnest(items) AS item FROM s
