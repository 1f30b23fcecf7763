-- Top 20 words per category over the trailing day ending 2026-03-31 00:00 UTC,
-- rows of the last three hours counted three times.
WITH day AS (
  SELECT category, title,
         CASE WHEN article_written_at >= TIMESTAMPTZ '2026-03-30 21:00:00+00' THEN 3 ELSE 1 END AS weight
  FROM news
  WHERE article_written_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
    AND article_written_at < TIMESTAMPTZ '2026-03-31 00:00:00+00'
),
words AS (
  SELECT category, weight,
         unnest(regexp_extract_all(regexp_replace(title, '\[[^\]\n]*\]', '', 'g'), '[가-힣a-zA-Z]+')) AS keyword
  FROM day
),
counts AS (
  SELECT category, keyword, CAST(sum(weight) AS BIGINT) AS counts
  FROM words GROUP BY category, keyword
)
SELECT category, CAST(rank AS INTEGER) AS rank, keyword, counts
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY counts DESC, keyword) AS rank
      FROM counts)
WHERE rank <= 20
