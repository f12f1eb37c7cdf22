-- One row per element of each 200 page whose body is a JSON array.
WITH pg AS (
    SELECT page_id, fetched_at, body FROM api_pages
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
),
els AS (
    SELECT page_id, fetched_at, CAST(i AS INTEGER) AS position, json_extract(body, '$[' || i || ']') AS e
    FROM pg, range(CAST(json_array_length(body) AS BIGINT)) t(i)
),
flat AS (
    SELECT page_id, fetched_at, position,
           json_extract_string(e, '$.id') AS event_id,
           json_extract_string(e, '$.type') AS event_type,
           json_extract_string(e, '$.actor.login') AS actor_login,
           json_extract_string(e, '$.repo.name') AS repo_name,
           json_extract_string(e, '$.created_at') AS event_created_at
    FROM els
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at, page_id, position) AS rn
        FROM flat WHERE event_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT page_id, fetched_at, position, event_id, event_type, actor_login, repo_name, event_created_at FROM flat
