-- The stored news after merging in the updates: one row for each URL of the updates, its
-- latest version; all other rows as they are.
WITH versions AS (
  SELECT * FROM news WHERE url IN (SELECT url FROM news_updates)
  UNION ALL SELECT * FROM news_updates
),
merged AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (
             PARTITION BY url
             ORDER BY scraped_at DESC NULLS LAST, title DESC NULLS LAST, content DESC NULLS LAST,
                      id DESC NULLS LAST, article_written_at DESC NULLS LAST, category DESC NULLS LAST,
                      hits DESC NULLS LAST, comments DESC NULLS LAST) AS r
    FROM versions)
  WHERE r = 1
  UNION ALL
  SELECT * FROM news WHERE url NOT IN (SELECT url FROM news_updates)
)
SELECT id, title, content, timezone('UTC', article_written_at) AS article_written_at,
       timezone('UTC', scraped_at) AS scraped_at, category, hits, comments, url,
       CAST(timezone('UTC', article_written_at) AS DATE) AS written_date
FROM merged
