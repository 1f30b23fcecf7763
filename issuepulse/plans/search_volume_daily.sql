-- Distinct searches per UTC day and normalised query.
WITH volume AS (
  SELECT day, query, count(DISTINCT search_id) AS searches
  FROM (SELECT CAST(timezone('UTC', searched_at) AS DATE) AS day, search_id,
               lower(trim(regexp_replace(query, '\s+', ' ', 'g'))) AS query
        FROM search_log)
  WHERE query IS NOT NULL AND query <> ''
  GROUP BY day, query
)
SELECT day, query, searches FROM volume
