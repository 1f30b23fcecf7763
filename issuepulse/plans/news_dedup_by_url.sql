-- One row per URL: latest scraped_at, then greatest title, content, id, publish
-- time, category (nulls lowest).
SELECT id, title, content, timezone('UTC', article_written_at) AS article_written_at,
       timezone('UTC', scraped_at) AS scraped_at, category, hits, comments, url
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY url
           ORDER BY scraped_at DESC NULLS LAST, title DESC NULLS LAST, content DESC NULLS LAST,
                    id DESC NULLS LAST, article_written_at DESC NULLS LAST, category DESC NULLS LAST) AS r
  FROM news)
WHERE r = 1
