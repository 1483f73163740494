-- read_visible_lines: DuckDB statement of what the query returns, over the raw tables.
SELECT file_path, byte_offset, line FROM access_log_lines
  WHERE line IS NOT NULL AND left(string_split(file_path, '/')[-1], 1) NOT IN ('.', '_')
