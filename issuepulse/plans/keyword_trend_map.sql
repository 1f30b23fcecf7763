-- Keyword-to-ratio map per category and day, null ratios left out.
WITH kw AS (SELECT DISTINCT category, day, keyword FROM keywords WHERE keyword IS NOT NULL),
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
)
SELECT category, day,
       map_from_entries(coalesce(list(struct_pack(k := keyword, v := ratio)) FILTER (WHERE ratio IS NOT NULL), [])) AS trends
FROM ratios GROUP BY category, day
