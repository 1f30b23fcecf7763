WITH titles AS (SELECT DISTINCT title FROM news WHERE title IS NOT NULL),
words AS (
  SELECT unnest(regexp_extract_all(regexp_replace(title, '\[[^\]\n]*\]', '', 'g'), '[가-힣a-zA-Z]+')) AS word
  FROM titles),
counted AS (SELECT word, count(*) AS n FROM words WHERE NOT regexp_matches(word, '[a-zA-Z]') GROUP BY word),
particles(particle) AS (
  VALUES ('은'), ('는'), ('이'), ('가'), ('을'), ('를'), ('에'), ('의'), ('도'), ('로'), ('으로'), ('와'), ('과'),
         ('에서'), ('까지'), ('마저')),
readings AS (
  SELECT word AS noun, NULL AS particle, n FROM counted
  UNION ALL
  SELECT word[:length(word) - length(particle)], particle, n FROM counted JOIN particles ON suffix(word, particle))
SELECT noun, count(DISTINCT particle) AS particles, CAST(sum(n) AS BIGINT) AS occurrences
FROM readings
WHERE length(noun) >= 2
GROUP BY noun
HAVING count(DISTINCT particle) >= 3
