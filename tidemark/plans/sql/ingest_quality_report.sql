-- Daily account of the topic by UTC arrival date.
WITH dec AS (
    SELECT message_id, received_at, value,
           CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
    FROM event_messages
),
f AS (
    SELECT message_id, received_at, value, is_obj,
           CASE WHEN is_obj THEN json_extract_string(value, '$.event_id') END AS event_id,
           CASE WHEN is_obj THEN json_extract_string(value, '$.event_type') END AS event_type,
           CASE WHEN is_obj THEN json_extract_string(value, '$.actor_login') END AS actor_login,
           CASE WHEN is_obj THEN json_extract_string(value, '$.repo_name') END AS repo_name,
           CASE WHEN is_obj THEN json_extract_string(value, '$.event_created_at') END AS created_text
    FROM dec
),
p AS (
    SELECT *,
           CASE WHEN regexp_full_match(created_text,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
                THEN try_cast(created_text AS TIMESTAMPTZ) END AS event_created_at
    FROM f
),
r AS (
    SELECT *,
           CASE WHEN NOT is_obj THEN 'not_json'
                WHEN event_id IS NULL OR event_type IS NULL OR actor_login IS NULL OR repo_name IS NULL
                     OR created_text IS NULL THEN 'missing_field'
                WHEN event_created_at IS NULL THEN 'bad_time' END AS reason
    FROM p
),
valid AS (SELECT * FROM r WHERE reason IS NULL),
firsts AS (SELECT event_id, min(message_id) AS first_id FROM valid GROUP BY event_id),
classed AS (
    SELECT r.*,
           CASE WHEN r.reason IS NOT NULL THEN NULL
                WHEN r.message_id <> fi.first_id THEN 'repeat'
                WHEN r.event_id IN (SELECT event_id FROM raw_events) THEN 'stored'
                ELSE 'new' END AS kind
    FROM r LEFT JOIN firsts fi ON r.event_id = fi.event_id
)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE reason = 'not_json') AS BIGINT) AS not_json,
       CAST(count(*) FILTER (WHERE reason = 'missing_field') AS BIGINT) AS missing_field,
       CAST(count(*) FILTER (WHERE reason = 'bad_time') AS BIGINT) AS bad_time,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE kind = 'repeat') AS BIGINT) AS repeat_copies,
       CAST(count(*) FILTER (WHERE kind = 'stored') AS BIGINT) AS already_stored,
       CAST(count(*) FILTER (WHERE kind = 'new') AS BIGINT) AS new_events
FROM classed
GROUP BY 1
ORDER BY 1
