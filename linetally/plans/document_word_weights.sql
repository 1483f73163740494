-- document_word_weights: DuckDB statement of what the query returns, over the raw tables.
WITH w AS (
  SELECT doc_id, unnest(list_filter(string_split_regex(text, '[ \t\n\r\f]+'), lambda x: x <> '')) AS word FROM documents
), c AS (
  SELECT doc_id, word, count(*) AS n FROM w GROUP BY doc_id, word
), d AS (SELECT word, count(*) AS docs FROM c GROUP BY word)
SELECT doc_id, word, n, docs, n * ln((SELECT count(DISTINCT doc_id) FROM c) / docs) AS weight FROM c JOIN d USING (word)
