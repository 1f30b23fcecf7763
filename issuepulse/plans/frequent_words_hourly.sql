-- The board at every whole hour from 2026-03-01 01:00 to 2026-03-31 00:00: a row
-- lies in the 24 windows ending in the 24 hours after it.
WITH rows AS (
  SELECT category, title, timezone('UTC', article_written_at) AS t
  FROM news
  WHERE article_written_at >= TIMESTAMPTZ '2026-02-28 01:00:00+00'
    AND article_written_at < TIMESTAMPTZ '2026-03-31 00:00:00+00'
),
windows AS (
  SELECT category, title, t,
         unnest(generate_series(date_trunc('hour', t) + INTERVAL 1 HOUR,
                                date_trunc('hour', t) + INTERVAL 24 HOUR, INTERVAL 1 HOUR)) AS as_of
  FROM rows
),
weighted AS (
  SELECT as_of, category, title, CASE WHEN t >= as_of - INTERVAL 3 HOUR THEN 3 ELSE 1 END AS weight
  FROM windows
  WHERE as_of >= TIMESTAMP '2026-03-01 01:00:00' AND as_of <= TIMESTAMP '2026-03-31 00:00:00'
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
