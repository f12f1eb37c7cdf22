-- Windows the live stream emits, with exact distinct actors (the stream itself is approximate).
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
timed AS (
    SELECT r.*, to_timestamp(floor(epoch(event_created_at) / 600) * 600) AS window_start,
           to_timestamp(floor(epoch(event_created_at) / 600) * 600 + 600) AS window_end,
           floor(epoch_us(received_at) / 30000000) AS slot
    FROM r WHERE event_created_at IS NOT NULL
),
slots AS (SELECT slot, max(event_created_at) AS slot_max FROM timed GROUP BY slot),
marks AS (
    SELECT slot, max(slot_max) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL 10 MINUTE AS watermark
    FROM slots
),
on_time AS (
    SELECT timed.* FROM timed JOIN marks USING (slot)
    WHERE watermark IS NULL OR window_end > watermark
)
SELECT window_start, window_end, CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(DISTINCT actor_login) AS BIGINT) AS unique_active_users
FROM on_time
GROUP BY window_start, window_end
HAVING window_end <= (SELECT max(event_created_at) FROM timed) - INTERVAL 10 MINUTE
ORDER BY window_start
