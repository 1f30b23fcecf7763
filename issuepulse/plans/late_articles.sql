-- Rows whose stored slot is not the slot (closed on the right) holding their publish time.
WITH slotted AS (
  SELECT *, make_timestamp(((epoch_us(article_written_at) + 599999999) // 600000000) * 600000000) AS due FROM news WHERE article_written_at IS NOT NULL
)
SELECT url, id, category, timezone('UTC', article_written_at) AS article_written_at,
       timezone('UTC', scraped_at) AS scraped_at,
       CAST(trunc((epoch_us(scraped_at) - epoch_us(due)) / 60000000.0) AS BIGINT) AS minutes_late
FROM slotted
WHERE timezone('UTC', scraped_at) <> due
