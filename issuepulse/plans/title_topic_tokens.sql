-- Each distinct non-null title with its topic tokens: tags and URL-like text
-- removed, runs longer than one letter, stopwords dropped, lower-cased.
WITH titles AS (SELECT DISTINCT title FROM news WHERE title IS NOT NULL),
stop AS (
  SELECT DISTINCT regexp_replace(word, '^\s+|\s+$', '', 'g') AS word FROM stopwords
),
stoplist AS (SELECT list(word) AS words FROM stop WHERE word <> '')
SELECT title,
       list_transform(
         list_filter(
           regexp_extract_all(
             regexp_replace(regexp_replace(title, '\[[^\]\n]*\]', '', 'g'),
                            '((http|https)://)?[a-zA-Z0-9./?:@\-_=#]+\.[a-zA-Z]{2,6}[a-zA-Z0-9.&/?:@\-_=#]*', ' ', 'g'),
             '[가-힣a-zA-Z]+'),
           lambda t: length(t) > 1 AND NOT list_contains(s.words, t)),
         lambda t: lower(t)) AS tokens
FROM titles, stoplist s
