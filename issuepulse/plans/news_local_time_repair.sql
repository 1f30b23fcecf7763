-- News rows with both times moved back nine hours and truncated to the second.
SELECT id, title, content,
       date_trunc('second', timezone('UTC', article_written_at) - INTERVAL 9 HOUR) AS article_written_at,
       date_trunc('second', timezone('UTC', scraped_at) - INTERVAL 9 HOUR) AS scraped_at,
       category, hits, comments, url
FROM news
