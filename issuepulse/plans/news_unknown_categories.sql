-- Stored rows whose category is not exactly a known label.
SELECT id, title, content, timezone('UTC', article_written_at) AS article_written_at,
       timezone('UTC', scraped_at) AS scraped_at, category, hits, comments, url
FROM news n
WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE c.category = n.category)
