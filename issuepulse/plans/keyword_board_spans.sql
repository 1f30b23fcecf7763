-- Unbroken stretches of hourly boards holding a keyword: a board row begins one
-- when the keyword was not on the board an hour before.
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
),
boards AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY as_of, category ORDER BY counts DESC, keyword) AS rank FROM counts)
  WHERE rank <= 20
),
begins AS (
  SELECT *, CASE WHEN lag(as_of) OVER w = as_of - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS begins
  FROM boards WINDOW w AS (PARTITION BY category, keyword ORDER BY as_of)
),
stretches AS (
  SELECT *, sum(begins) OVER (PARTITION BY category, keyword ORDER BY as_of) AS stretch FROM begins
),
peaks AS (
  SELECT *, max(counts) OVER (PARTITION BY category, keyword, stretch) AS peak FROM stretches
)
SELECT category, keyword, min(as_of) AS first_as_of, max(as_of) AS last_as_of, count(*) AS hours,
       CAST(min(rank) AS INTEGER) AS best_rank, max(counts) AS peak_counts,
       min(as_of) FILTER (WHERE counts = peak) AS peak_as_of
FROM peaks GROUP BY category, keyword, stretch
