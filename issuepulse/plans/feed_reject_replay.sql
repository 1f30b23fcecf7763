-- News rows of pages rejected at first landing, from their earliest acceptable re-fetch.
WITH fetches AS (
  SELECT * FROM (
    SELECT *, false AS refetched, row_number() OVER (PARTITION BY page_key ORDER BY fetched_at) AS r FROM feed_pages)
  WHERE r = 1
  UNION ALL
  SELECT *, true AS refetched, 0 AS r FROM feed_refetches
),
decoded AS (
  SELECT page_key, category_code, scrap_time, fetched_at, refetched,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_extract_string(body, '$.airsResult') IS NOT NULL
                   AND json_valid(json_extract_string(body, '$.airsResult'))
                   AND json_type(json_extract_string(body, '$.airsResult')) = 'OBJECT'
              THEN json_extract_string(body, '$.airsResult') END AS airs
  FROM fetches
),
listed AS (
  SELECT *,
         CASE WHEN json_type(json_extract(airs, '$.result."' || CAST(category_code AS VARCHAR) || '"')) = 'ARRAY'
              THEN from_json(json_extract(airs, '$.result."' || CAST(category_code AS VARCHAR) || '"'), '["JSON"]')
         END AS items
  FROM decoded
),
checked AS (
  SELECT *,
    CASE WHEN airs IS NULL THEN 'body_not_json'
         WHEN items IS NULL THEN 'section_missing'
         WHEN list_bool_or(list_transform(items, lambda i:
              NOT coalesce(regexp_full_match(json_extract_string(i, '$.serviceTime'), '[0-9]{1,18}'), false)))
           THEN 'bad_service_time'
         WHEN list_bool_or(list_transform(items, lambda i:
              TRY_CAST(json_extract_string(i, '$.serviceTime') AS BIGINT) > epoch_ms(scrap_time) - 600000
              AND TRY_CAST(json_extract_string(i, '$.serviceTime') AS BIGINT) <= epoch_ms(scrap_time)
              AND NOT (json_exists(i, '$.articleId') AND json_exists(i, '$.title')
                       AND json_exists(i, '$.summary') AND json_exists(i, '$.officeId'))))
           THEN 'missing_field'
    END AS reason
  FROM listed
),
good AS (
  SELECT *, row_number() OVER (PARTITION BY page_key ORDER BY fetched_at) AS r
  FROM checked
  WHERE refetched AND reason IS NULL
    AND page_key IN (SELECT page_key FROM checked WHERE NOT refetched AND reason IS NOT NULL)
),
items AS (
  SELECT category_code, scrap_time, unnest(list_filter(items, lambda i: TRY_CAST(json_extract_string(i, '$.serviceTime') AS BIGINT) > epoch_ms(scrap_time) - 600000
              AND TRY_CAST(json_extract_string(i, '$.serviceTime') AS BIGINT) <= epoch_ms(scrap_time))) AS item
  FROM good WHERE r = 1
)
SELECT json_extract_string(s.item, '$.articleId') AS id,
       json_extract_string(s.item, '$.title') AS title,
       json_extract_string(s.item, '$.summary') AS content,
       epoch_ms(CAST(json_extract_string(s.item, '$.serviceTime') AS BIGINT)) AS article_written_at,
       timezone('UTC', s.scrap_time) AS scraped_at,
       c.category,
       0 AS hits, 0 AS comments,
       'https://news.example.com/article/' || coalesce(json_extract_string(s.item, '$.officeId'), 'None') || '/'
         || coalesce(json_extract_string(s.item, '$.articleId'), 'None') AS url
FROM items s LEFT JOIN categories c ON c.category_code = s.category_code
