-- Top 20 nouns per category over the boosted trailing day. A word's noun is its
-- longest prefix in the lexicon; else the word without its longest trailing
-- particle, if something remains; else the word.
WITH day AS (
  SELECT category, title,
         CASE WHEN article_written_at >= TIMESTAMPTZ '2026-03-30 21:00:00+00' THEN 3 ELSE 1 END AS weight
  FROM news
  WHERE article_written_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
    AND article_written_at < TIMESTAMPTZ '2026-03-31 00:00:00+00'
),
runs AS (
  SELECT category, weight,
         unnest(regexp_extract_all(regexp_replace(title, '\[[^\]\n]*\]', '', 'g'), '[가-힣a-zA-Z]+')) AS run
  FROM day
),
distinct_runs AS (SELECT DISTINCT run FROM runs),
prefixes AS (
  SELECT run, unnest(range(1, length(run) + 1)) AS n FROM distinct_runs
),
longest AS (
  SELECT p.run, max(p.n) AS n
  FROM prefixes p JOIN noun_lexicon l ON l.noun = substr(p.run, 1, p.n)
  GROUP BY p.run
),
nouns AS (
  SELECT d.run,
         coalesce(substr(d.run, 1, l.n),
                  CASE WHEN d.run NOT IN ('은', '는', '이', '가', '을', '를', '에', '의', '도', '로', '으로', '와', '과', '에서', '까지', '마저')
                       THEN nullif(regexp_extract(d.run, '^(.+?)(에서|까지|마저|으로|은|는|이|가|을|를|에|의|도|로|와|과)$', 1), '') END,
                  d.run) AS noun
  FROM distinct_runs d LEFT JOIN longest l ON l.run = d.run
),
counts AS (
  SELECT r.category, n.noun AS keyword, CAST(sum(r.weight) AS BIGINT) AS counts
  FROM runs r JOIN nouns n ON n.run = r.run
  GROUP BY r.category, n.noun
)
SELECT category, CAST(rank AS INTEGER) AS rank, keyword, counts
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY counts DESC, keyword) AS rank
      FROM counts)
WHERE rank <= 20
