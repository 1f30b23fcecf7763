WITH words AS (
  SELECT DISTINCT category, url, CAST(article_written_at AS DATE) AS day,
         unnest(regexp_extract_all(regexp_replace(title, '\[[^\]\n]*\]', '', 'g'), '[가-힣a-zA-Z]+')) AS run
  FROM news),
prefixes AS (
  SELECT run, max(length(noun)) AS longest
  FROM (SELECT DISTINCT run FROM words) JOIN noun_lexicon ON starts_with(run, noun)
  GROUP BY run),
nouns AS (
  SELECT DISTINCT category, url, day,
         CASE WHEN longest IS NOT NULL THEN run[:longest]
              WHEN regexp_full_match(run, '은|는|이|가|을|를|에|의|도|로|으로|와|과|에서|까지|마저') THEN run
              ELSE regexp_replace(run, '^(.+?)(으로|에서|까지|마저|은|는|이|가|을|를|에|의|도|로|와|과)$', '\1') END AS keyword
  FROM words LEFT JOIN prefixes USING (run)),
midnights AS (SELECT CAST(unnest(generate_series(DATE '2026-03-09', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS as_of),
counted AS (
  SELECT as_of, category, keyword, count(DISTINCT url) FILTER (day = as_of - 1) AS today,
         count(DISTINCT url) FILTER (day < as_of - 1) AS before
  FROM midnights JOIN nouns ON day < as_of AND day >= as_of - 8
  GROUP BY ALL
  HAVING today > 0),
scored AS (SELECT *, round((today - before / 7) / sqrt(before / 7 + 1), 6) AS score FROM counted),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY as_of, category ORDER BY score DESC, keyword) AS rank FROM scored)
SELECT CAST(as_of AS TIMESTAMP) AT TIME ZONE 'UTC' AS as_of, category, CAST(rank AS INTEGER) AS rank, keyword, today, before, score
FROM ranked
WHERE rank <= 20
