-- Each distinct non-null title with its words reduced to nouns: longest lexicon
-- prefix, else one trailing particle stripped if something remains, else the word.
WITH titles AS (SELECT DISTINCT title FROM news WHERE title IS NOT NULL),
runs AS (
  SELECT title, unnest(regexp_extract_all(regexp_replace(title, '\[[^\]\n]*\]', '', 'g'), '[가-힣a-zA-Z]+')) AS run,
         unnest(range(1, length(regexp_extract_all(regexp_replace(title, '\[[^\]\n]*\]', '', 'g'), '[가-힣a-zA-Z]+')) + 1)) AS pos
  FROM titles
),
distinct_runs AS (SELECT DISTINCT run FROM runs),
prefixes AS (SELECT run, unnest(range(1, length(run) + 1)) AS n FROM distinct_runs),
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
)
SELECT t.title, coalesce(x.nouns, []) AS nouns
FROM titles t
LEFT JOIN (SELECT r.title, list(n.noun ORDER BY r.pos) AS nouns
           FROM runs r JOIN nouns n ON n.run = r.run GROUP BY r.title) x ON x.title = t.title
