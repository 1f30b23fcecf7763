-- Rejected first landings of feed pages with the first rule each breaks.
WITH first AS (
  SELECT page_key, category_code, scrap_time, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY page_key ORDER BY fetched_at) AS r FROM feed_pages)
  WHERE r = 1
),
decoded AS (
  SELECT page_key, category_code, scrap_time, fetched_at,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_extract_string(body, '$.airsResult') IS NOT NULL
                   AND json_valid(json_extract_string(body, '$.airsResult'))
                   AND json_type(json_extract_string(body, '$.airsResult')) = 'OBJECT'
              THEN json_extract_string(body, '$.airsResult') END AS airs
  FROM first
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
)
SELECT page_key, category_code, timezone('UTC', scrap_time) AS scrap_time,
       timezone('UTC', fetched_at) AS fetched_at, reason
FROM checked WHERE reason IS NOT NULL
