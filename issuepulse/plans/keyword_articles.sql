-- The day's articles whose headline holds a word of the board, one row per word and
-- URL, in the version stored last.
WITH day AS (
  SELECT category, url, title, scraped_at, article_written_at,
         CASE WHEN article_written_at >= TIMESTAMPTZ '2026-03-30 21:00:00+00' THEN 3 ELSE 1 END AS weight,
         regexp_extract_all(regexp_replace(title, '\[[^\]\n]*\]', '', 'g'), '[가-힣a-zA-Z]+') AS words
  FROM news
  WHERE article_written_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
    AND article_written_at < TIMESTAMPTZ '2026-03-31 00:00:00+00'
),
counts AS (
  SELECT category, keyword, sum(weight) AS counts
  FROM (SELECT category, weight, unnest(words) AS keyword FROM day)
  GROUP BY category, keyword
),
board AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY counts DESC, keyword) AS rank FROM counts)
  WHERE rank <= 20
),
versions AS (
  SELECT b.category, b.rank, b.keyword, d.url, d.title, d.article_written_at,
         row_number() OVER (PARTITION BY b.category, b.keyword, d.url
                            ORDER BY d.scraped_at DESC, d.title DESC, d.article_written_at DESC) AS version
  FROM board b JOIN day d ON d.category = b.category AND list_contains(d.words, b.keyword)
)
SELECT category, CAST(rank AS INTEGER) AS rank, keyword, url, title,
       timezone('UTC', article_written_at) AS article_written_at
FROM versions WHERE version = 1
