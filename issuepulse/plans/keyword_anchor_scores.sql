-- Each keyword's searches on its day relative to the anchor query.
WITH volume AS (
  SELECT day, query, count(DISTINCT search_id) AS searches
  FROM (SELECT CAST(timezone('UTC', searched_at) AS DATE) AS day, search_id,
               lower(trim(regexp_replace(query, '\s+', ' ', 'g'))) AS query
        FROM search_log)
  WHERE query IS NOT NULL
  GROUP BY day, query
),
kw AS (SELECT DISTINCT category, day, keyword FROM keywords WHERE keyword IS NOT NULL),
scored AS (
  SELECT s.*, coalesce(v.searches, 0) AS volume, coalesce(a.searches, 0) AS anchor_volume
  FROM kw s
  LEFT JOIN volume v ON v.day = s.day AND v.query = lower(trim(regexp_replace(s.keyword, '\s+', ' ', 'g')))
  LEFT JOIN volume a ON a.day = s.day AND a.query = '포털'
)
SELECT category, day, keyword, volume, anchor_volume,
       CASE WHEN anchor_volume > 0 THEN 100.0 * volume / greatest(volume, anchor_volume) END AS score,
       CASE WHEN anchor_volume > 0 THEN volume / anchor_volume END AS ratio
FROM scored
