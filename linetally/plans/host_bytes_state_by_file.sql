-- host_bytes_state_by_file: DuckDB statement of what the query returns, over the raw tables.
WITH v AS (
  SELECT file_path, byte_offset, line FROM access_log_lines
  WHERE line IS NOT NULL AND left(string_split(file_path, '/')[-1], 1) NOT IN ('.', '_')
), f AS (
  SELECT file_path, byte_offset, line, CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split_regex(rtrim(line, ' '), ' +') END AS t FROM v
), p AS (
  SELECT file_path, byte_offset, line, t[1] AS host, coalesce(t[-1], '') AS token FROM f
), q AS (
  SELECT *, CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS INTEGER) END AS bytes FROM p
)
SELECT file_path, host, CAST(sum(bytes) AS BIGINT) AS total, CAST(count(bytes) AS BIGINT) AS n FROM q WHERE bytes IS NOT NULL GROUP BY file_path, host
