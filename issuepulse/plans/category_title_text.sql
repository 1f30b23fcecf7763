-- Each category's tag-stripped headlines of the boosted trailing day as one text:
-- a headline repeated weight times, ordered by publish time, URL and headline.
WITH day AS (
  SELECT category, url, article_written_at AS t,
         regexp_replace(title, '\[[^\]\n]*\]', '', 'g') AS s,
         CASE WHEN article_written_at >= TIMESTAMPTZ '2026-03-30 21:00:00+00' THEN 3 ELSE 1 END AS weight
  FROM news
  WHERE article_written_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
    AND article_written_at < TIMESTAMPTZ '2026-03-31 00:00:00+00'
    AND title IS NOT NULL
),
repeated AS (SELECT category, url, t, s, unnest(range(weight)) AS k FROM day)
SELECT category, string_agg(s, ' ' ORDER BY t, url, s) AS text
FROM repeated GROUP BY category
