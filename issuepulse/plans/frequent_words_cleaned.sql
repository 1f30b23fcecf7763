-- Top 20 topic tokens per category over the boosted trailing day: tags and URL-like
-- text removed, letter runs longer than one letter, stopwords (trimmed,
-- case-sensitive) dropped, then lower-cased.
WITH day AS (
  SELECT category, title,
         CASE WHEN article_written_at >= TIMESTAMPTZ '2026-03-30 21:00:00+00' THEN 3 ELSE 1 END AS weight
  FROM news
  WHERE article_written_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
    AND article_written_at < TIMESTAMPTZ '2026-03-31 00:00:00+00'
),
stop AS (
  SELECT DISTINCT regexp_replace(word, '^\s+|\s+$', '', 'g') AS word FROM stopwords
),
runs AS (
  SELECT category, weight,
         unnest(regexp_extract_all(
           regexp_replace(regexp_replace(title, '\[[^\]\n]*\]', '', 'g'),
                          '((http|https)://)?[a-zA-Z0-9./?:@\-_=#]+\.[a-zA-Z]{2,6}[a-zA-Z0-9.&/?:@\-_=#]*', ' ', 'g'),
           '[가-힣a-zA-Z]+')) AS token
  FROM day
),
counts AS (
  SELECT category, lower(token) AS keyword, CAST(sum(weight) AS BIGINT) AS counts
  FROM runs
  WHERE length(token) > 1 AND token NOT IN (SELECT word FROM stop WHERE word <> '')
  GROUP BY category, lower(token)
)
SELECT category, CAST(rank AS INTEGER) AS rank, keyword, counts
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY counts DESC, keyword) AS rank
      FROM counts)
WHERE rank <= 20
