-- Weighted count of every headline word per category over the boosted trailing day.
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
)
SELECT category, keyword, CAST(sum(weight) AS BIGINT) AS counts
FROM words GROUP BY category, keyword
