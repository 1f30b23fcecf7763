-- Smoothed IDF of each vocabulary term, weights counted as repeated documents.
WITH docs AS (
  SELECT category, title,
         CAST(sum(CASE WHEN article_written_at >= TIMESTAMPTZ '2026-03-30 21:00:00+00' THEN 3 ELSE 1 END) AS BIGINT) AS weight
  FROM news
  WHERE article_written_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
    AND article_written_at < TIMESTAMPTZ '2026-03-31 00:00:00+00'
  GROUP BY category, title
),
stop AS (
  SELECT DISTINCT regexp_replace(word, '^\s+|\s+$', '', 'g') AS word FROM stopwords
),
tokens AS (
  SELECT category, title, weight,
         unnest(regexp_extract_all(
           regexp_replace(regexp_replace(title, '\[[^\]\n]*\]', '', 'g'),
                          '((http|https)://)?[a-zA-Z0-9./?:@\-_=#]+\.[a-zA-Z]{2,6}[a-zA-Z0-9.&/?:@\-_=#]*', ' ', 'g'),
           '[가-힣a-zA-Z]+')) AS token
  FROM docs
),
tf AS (
  SELECT category, title, lower(token) AS term, CAST(count(*) AS BIGINT) AS tf, weight AS doc_weight
  FROM tokens
  WHERE length(token) > 1 AND token NOT IN (SELECT word FROM stop WHERE word <> '')
  GROUP BY category, title, lower(token), weight
),
stats AS (
  SELECT category, term, CAST(sum(doc_weight * tf) AS BIGINT) AS corpus_count,
         CAST(sum(doc_weight) AS BIGINT) AS df
  FROM tf GROUP BY category, term
),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY corpus_count DESC, term) AS r FROM stats)
  WHERE r <= 500
),
vocab AS (
  SELECT category, term, corpus_count, df,
         CAST(row_number() OVER (PARTITION BY category ORDER BY term) - 1 AS INTEGER) AS term_index
  FROM chosen
),
totals AS (SELECT category, CAST(sum(weight) AS BIGINT) AS n_docs FROM docs GROUP BY category),
idf AS (
  SELECT v.category, v.term, t.n_docs, v.df, ln((1 + t.n_docs) / (1 + v.df)) + 1 AS idf
  FROM vocab v JOIN totals t ON t.category = v.category
)
SELECT category, term, n_docs, df, idf FROM idf
