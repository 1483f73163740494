-- documents_word_count: DuckDB statement of what the query returns, over the raw tables.
SELECT word, CAST(count(*) AS BIGINT) AS n FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents WHERE text IS NOT NULL) GROUP BY word
