-- Every row of the trailing day with its recency weight (3 in the last three hours).
SELECT category, title,
       CAST(CASE WHEN article_written_at >= TIMESTAMPTZ '2026-03-30 21:00:00+00' THEN 3 ELSE 1 END AS INTEGER) AS weight
FROM news
WHERE article_written_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
  AND article_written_at < TIMESTAMPTZ '2026-03-31 00:00:00+00'
