-- Distinct stopwords, trimmed, blank lines dropped.
SELECT DISTINCT regexp_replace(word, '^\s+|\s+$', '', 'g') AS word
FROM stopwords
WHERE regexp_replace(word, '^\s+|\s+$', '', 'g') <> ''
