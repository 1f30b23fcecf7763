WITH words AS (
  SELECT category, CAST(article_written_at AS DATE) AS day,
         unnest(regexp_extract_all(regexp_replace(title, '\[[^\]\n]*\]', '', 'g'), '[가-힣a-zA-Z]+')) AS keyword
  FROM news
  WHERE article_written_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND article_written_at < TIMESTAMPTZ '2026-03-31 00:00:00+00'),
daily AS (SELECT category, day, keyword, count(*) AS n FROM words GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
periods AS (SELECT a.day AS first_day, b.day AS end_day FROM days a JOIN days b ON a.day < b.day),
counted AS (
  SELECT first_day, end_day, category, keyword, CAST(sum(n) AS BIGINT) AS counts
  FROM periods JOIN daily ON day >= first_day AND day < end_day
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY first_day, end_day, category ORDER BY counts DESC, keyword) AS rank
  FROM counted)
SELECT CAST(first_day AS TIMESTAMP) AT TIME ZONE 'UTC' AS period_start, CAST(end_day AS TIMESTAMP) AT TIME ZONE 'UTC' AS period_end,
       category, CAST(rank AS INTEGER) AS rank, keyword, counts
FROM ranked
WHERE rank <= 20
