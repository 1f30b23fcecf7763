-- Each distinct non-null title cleansed to Hangul and Latin letters.
SELECT title,
       regexp_replace(
         regexp_replace(title, '((http|https)://)?[a-zA-Z0-9./?:@\-_=#]+\.[a-zA-Z]{2,6}[a-zA-Z0-9.&/?:@\-_=#]*', ' ', 'g'),
         '[^가-힣a-zA-Z]+', ' ', 'g') AS cleansed
FROM (SELECT DISTINCT title FROM news WHERE title IS NOT NULL)
