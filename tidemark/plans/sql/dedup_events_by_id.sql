-- The earliest-received valid copy of each event id.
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
valid AS (SELECT * FROM r WHERE reason IS NULL)
SELECT event_id, message_id, event_type, actor_login, repo_name, event_created_at
FROM valid v
WHERE message_id = (SELECT min(message_id) FROM valid w WHERE w.event_id = v.event_id)
