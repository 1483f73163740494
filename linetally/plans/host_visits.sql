-- host_visits: DuckDB statement of what the query returns, over the raw tables.
WITH v AS (
  SELECT file_path, byte_offset, line FROM access_log_lines
  WHERE line IS NOT NULL AND left(string_split(file_path, '/')[-1], 1) NOT IN ('.', '_')
), t AS (
  SELECT file_path, byte_offset, line, CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split_regex(rtrim(line, ' '), ' +') END AS t FROM v
), q AS (
  SELECT t[1] AS host,
         try_strptime(regexp_extract(line, '\[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS time,
         CASE WHEN regexp_full_match(t[-1], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(t[-1] AS INTEGER), 0) ELSE 0 END AS size
  FROM t
), r AS (SELECT host, CAST(epoch(time) AS BIGINT) AS s, size FROM q WHERE time IS NOT NULL), g AS (
  SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY host ORDER BY s) <= 1800 THEN 0 ELSE 1 END AS begins FROM r
), n AS (
  SELECT *, sum(begins) OVER (PARTITION BY host ORDER BY s, begins DESC ROWS UNBOUNDED PRECEDING) AS visit FROM g
)
SELECT host, to_timestamp(min(s)) AT TIME ZONE 'UTC' AS started_at, to_timestamp(max(s)) AT TIME ZONE 'UTC' AS ended_at,
       count(*) AS requests, CAST(sum(size) AS BIGINT) AS bytes
FROM n GROUP BY host, visit
