WITH day AS (
  SELECT * FROM news
  WHERE article_written_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00' AND article_written_at < TIMESTAMPTZ '2026-03-31 00:00:00+00'),
words AS (
  SELECT category, url, scraped_at, title, article_written_at,
         regexp_extract_all(regexp_replace(title, '\[[^\]\n]*\]', '', 'g'), '[가-힣a-zA-Z]+') AS found
  FROM day),
counted AS (
  SELECT category, keyword,
         sum(CASE WHEN article_written_at >= TIMESTAMPTZ '2026-03-30 21:00:00+00' THEN 3 ELSE 1 END) AS counts
  FROM (SELECT category, article_written_at, unnest(found) AS keyword FROM words)
  GROUP BY ALL),
board AS (
  SELECT category, keyword, row_number() OVER (PARTITION BY category ORDER BY counts DESC, keyword) AS rank
  FROM counted QUALIFY rank <= 20),
versions AS (
  SELECT b.category, b.rank, b.keyword, w.url, w.article_written_at
  FROM board b JOIN words w ON b.category IS NOT DISTINCT FROM w.category AND list_contains(w.found, b.keyword)
  QUALIFY row_number() OVER (PARTITION BY b.category, b.keyword, w.url
                             ORDER BY w.scraped_at DESC, w.title DESC, w.article_written_at DESC) = 1),
hours AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-30 00:00:00+00', TIMESTAMPTZ '2026-03-30 23:00:00+00', INTERVAL 1 HOUR)) AS hour)
SELECT b.category, CAST(b.rank AS INTEGER) AS rank, b.keyword, h.hour, count(v.url) AS articles
FROM board b CROSS JOIN hours h
LEFT JOIN versions v ON v.category IS NOT DISTINCT FROM b.category AND v.rank = b.rank
  AND v.article_written_at >= h.hour AND v.article_written_at < h.hour + INTERVAL 1 HOUR
GROUP BY ALL
