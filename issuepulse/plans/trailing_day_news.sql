-- News rows published in the 24 hours before 2026-03-31 00:00 UTC.
SELECT id, title, timezone('UTC', article_written_at) AS article_written_at,
       timezone('UTC', scraped_at) AS scraped_at, category
FROM news
WHERE article_written_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
  AND article_written_at < TIMESTAMPTZ '2026-03-31 00:00:00+00'
