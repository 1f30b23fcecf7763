-- The board at each midnight from 2026-03-02 to 2026-03-31: each row lies in the
-- one window ending at the next midnight, boosted in its last three hours.
WITH rows AS (
  SELECT category, title, timezone('UTC', article_written_at) AS t
  FROM news
  WHERE article_written_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
    AND article_written_at < TIMESTAMPTZ '2026-03-31 00:00:00+00'
),
weighted AS (
  SELECT category, title, date_trunc('day', t) + INTERVAL 1 DAY AS as_of,
         CASE WHEN t >= date_trunc('day', t) + INTERVAL 21 HOUR THEN 3 ELSE 1 END AS weight
  FROM rows
),
words AS (
  SELECT as_of, category, weight,
         unnest(regexp_extract_all(regexp_replace(title, '\[[^\]\n]*\]', '', 'g'), '[가-힣a-zA-Z]+')) AS keyword
  FROM weighted
),
counts AS (
  SELECT as_of, category, keyword, CAST(sum(weight) AS BIGINT) AS counts
  FROM words GROUP BY as_of, category, keyword
)
SELECT as_of, category, CAST(rank AS INTEGER) AS rank, keyword, counts
FROM (SELECT *, row_number() OVER (PARTITION BY as_of, category ORDER BY counts DESC, keyword) AS rank
      FROM counts)
WHERE rank <= 20
