-- word_phrases: DuckDB statement of what the query returns, over the raw tables.
WITH v AS (
  SELECT file_path, byte_offset, line FROM corpus_lines
  WHERE line IS NOT NULL AND left(string_split(file_path, '/')[-1], 1) NOT IN ('.', '_')
), w AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM v
), p AS (
  SELECT w[i] AS a, w[i + 1] AS b FROM (SELECT w, unnest(range(1, len(w))) AS i FROM w)
), k AS (
  SELECT a, b, CAST(count(*) AS DOUBLE) AS n FROM p GROUP BY a, b
), t AS (
  SELECT a, b, n, sum(n) OVER (PARTITION BY a) AS r, sum(n) OVER (PARTITION BY b) AS c, sum(n) OVER () AS t FROM k
), s AS (
  SELECT a, b, n, r, c, t, 2 * (
    n * ln(n / (r * c / t))
    + CASE WHEN r > n THEN (r - n) * ln((r - n) / (r * (t - c) / t)) ELSE 0 END
    + CASE WHEN c > n THEN (c - n) * ln((c - n) / ((t - r) * c / t)) ELSE 0 END
    + CASE WHEN t - r - c + n > 0 THEN (t - r - c + n) * ln((t - r - c + n) / ((t - r) * (t - c) / t)) ELSE 0 END
  ) AS score
  FROM t WHERE n >= 5 AND n > r * c / t
)
SELECT a AS first_word, b AS second_word, CAST(n AS BIGINT) AS n, score FROM s WHERE score >= 10.83
