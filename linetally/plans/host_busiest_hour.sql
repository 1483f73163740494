-- host_busiest_hour: DuckDB statement of what the query returns, over the raw tables.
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
), r AS (SELECT host, CAST(epoch(time) AS BIGINT) AS s, size FROM q WHERE time IS NOT NULL), w AS (
  SELECT host, s, count(*) OVER hour AS requests, sum(size) OVER hour AS bytes FROM r
  WINDOW hour AS (PARTITION BY host ORDER BY s RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING)
), b AS (
  SELECT DISTINCT host, s, requests, bytes, rank() OVER (PARTITION BY host ORDER BY requests DESC, s) AS place FROM w
)
SELECT host, to_timestamp(s) AT TIME ZONE 'UTC' AS started_at, requests, CAST(bytes AS BIGINT) AS bytes FROM b WHERE place = 1
