-- Search-log score against the trend service's ratio for each keyword.
WITH volume AS (
  SELECT day, query, count(DISTINCT search_id) AS searches
  FROM (SELECT CAST(timezone('UTC', searched_at) AS DATE) AS day, search_id,
               lower(trim(regexp_replace(query, '\s+', ' ', 'g'))) AS query
        FROM search_log)
  WHERE query IS NOT NULL
  GROUP BY day, query
),
kw AS (SELECT DISTINCT category, day, keyword FROM keywords WHERE keyword IS NOT NULL),
parsed AS (
  SELECT category, day, keyword, fetched_at,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND body <> 'null' THEN
           list_filter(json_transform(body, '{"results":[{"title":"VARCHAR","data":[{"ratio":"DOUBLE"}]}]}').results,
                       lambda r: r.title = category)[-1].data[1].ratio
         END AS ratio
  FROM trend_responses
),
best AS (
  SELECT category, day, keyword, ratio FROM (
    SELECT *, row_number() OVER (PARTITION BY category, day, keyword
                                 ORDER BY fetched_at DESC, ratio DESC NULLS LAST) AS r
    FROM parsed)
  WHERE r = 1
),
ratios AS (
  SELECT k.category, k.day, k.keyword, b.ratio
  FROM kw k LEFT JOIN best b ON b.category = k.category AND b.day = k.day AND b.keyword = k.keyword
),
scored AS (
  SELECT s.*, coalesce(v.searches, 0) AS volume, coalesce(a.searches, 0) AS anchor_volume
  FROM kw s
  LEFT JOIN volume v ON v.day = s.day AND v.query = lower(trim(regexp_replace(s.keyword, '\s+', ' ', 'g')))
  LEFT JOIN volume a ON a.day = s.day AND a.query = '포털'
),
log AS (SELECT category, day, keyword,
               CASE WHEN anchor_volume > 0 THEN 100.0 * volume / greatest(volume, anchor_volume) END AS log_score
        FROM scored)
SELECT r.category, r.day, r.keyword, r.ratio AS service_ratio, l.log_score, l.log_score - r.ratio AS difference
FROM ratios r JOIN log l ON l.category = r.category AND l.day = r.day AND l.keyword = r.keyword
