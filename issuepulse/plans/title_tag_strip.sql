-- Each distinct non-null title with its '[...]' tags removed.
SELECT title, regexp_replace(title, '\[[^\]\n]*\]', '', 'g') AS stripped
FROM (SELECT DISTINCT title FROM news WHERE title IS NOT NULL)
