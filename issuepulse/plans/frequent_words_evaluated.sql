-- The current board with each word's anchor-relative searches on 2026-03-30.
WITH volume AS (
  SELECT day, query, count(DISTINCT search_id) AS searches
  FROM (SELECT CAST(timezone('UTC', searched_at) AS DATE) AS day, search_id,
               lower(trim(regexp_replace(query, '\s+', ' ', 'g'))) AS query
        FROM search_log)
  WHERE query IS NOT NULL AND query <> ''
  GROUP BY day, query
),
day AS (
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
),
counts AS (
  SELECT category, keyword, CAST(sum(weight) AS BIGINT) AS counts
  FROM words GROUP BY category, keyword
),
board AS (
SELECT category, CAST(rank AS INTEGER) AS rank, keyword, counts, DATE '2026-03-30' AS day
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY counts DESC, keyword) AS rank
      FROM counts)
WHERE rank <= 20
),
scored AS (
  SELECT s.*, coalesce(v.searches, 0) AS volume, coalesce(a.searches, 0) AS anchor_volume
  FROM board s
  LEFT JOIN volume v ON v.day = s.day AND v.query = lower(trim(regexp_replace(s.keyword, '\s+', ' ', 'g')))
  LEFT JOIN volume a ON a.day = s.day AND a.query = '포털'
)
SELECT category, rank, keyword, counts, volume, anchor_volume,
       CASE WHEN anchor_volume > 0 THEN 100.0 * volume / greatest(volume, anchor_volume) END AS score,
       CASE WHEN anchor_volume > 0 THEN volume / anchor_volume END AS ratio
FROM scored
