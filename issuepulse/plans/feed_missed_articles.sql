-- Articles listed on a landed page but in no slot of an accepted first landing.
WITH landings AS (
  SELECT *, fetched_at = min(fetched_at) OVER (PARTITION BY page_key) AS is_first FROM feed_pages
),
decoded AS (
  SELECT page_key, category_code, scrap_time, fetched_at, is_first,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_extract_string(body, '$.airsResult') IS NOT NULL
                   AND json_valid(json_extract_string(body, '$.airsResult'))
                   AND json_type(json_extract_string(body, '$.airsResult')) = 'OBJECT'
              THEN json_extract_string(body, '$.airsResult') END AS airs
  FROM landings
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
items AS (
  SELECT page_key, scrap_time, fetched_at, is_first, reason, unnest(items) AS item FROM checked WHERE items IS NOT NULL
),
listings AS (
  SELECT *, ms > epoch_ms(scrap_time) - 600000 AND ms <= epoch_ms(scrap_time) AS in_slot
  FROM (SELECT *, 'https://news.example.com/article/' || json_extract_string(item, '$.officeId') || '/'
                    || json_extract_string(item, '$.articleId') AS url,
               CASE WHEN regexp_full_match(json_extract_string(item, '$.serviceTime'), '[0-9]{1,18}')
                    THEN CAST(json_extract_string(item, '$.serviceTime') AS BIGINT) END AS ms
        FROM items)
  WHERE url IS NOT NULL AND ms IS NOT NULL
)
SELECT url, epoch_ms(min(ms)) AS article_written_at, timezone('UTC', min(fetched_at)) AS first_seen_at,
       timezone('UTC', max(fetched_at)) AS last_seen_at, count(DISTINCT page_key) AS pages, bool_or(in_slot) AS in_slot
FROM listings GROUP BY url
HAVING NOT bool_or(in_slot AND is_first AND reason IS NULL)
