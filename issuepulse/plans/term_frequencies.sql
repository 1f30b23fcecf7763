-- Occurrences of each topic token in each weighted headline document of the day.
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
)
SELECT category, title, term, tf, doc_weight FROM tf
