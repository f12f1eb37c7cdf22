-- The monthly growth summary as it stood after each arrival month of messages.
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
valid AS (
    SELECT *, CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS loaded_month FROM r WHERE reason IS NULL
),
added AS (
    SELECT * FROM valid
    WHERE event_id NOT IN (SELECT event_id FROM raw_events)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_month, message_id) = 1
),
loads AS (
    SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS loaded_month FROM event_messages
),
log AS (
    SELECT loaded_month, actor_login, event_type, event_created_at FROM loads CROSS JOIN raw_events
    UNION ALL
    SELECT l.loaded_month, a.actor_login, a.event_type, a.event_created_at
    FROM loads l JOIN added a ON a.loaded_month <= l.loaded_month
),
active AS (
    SELECT DISTINCT loaded_month, actor_login AS user_id,
           CAST(date_trunc('month', timezone('UTC', event_created_at)) AS DATE) AS activity_month
    FROM log
    WHERE event_type IN ('PushEvent', 'PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent', 'PullRequestReviewEvent')
      AND actor_login NOT ILIKE '%[bot]%'
),
steps AS (
    SELECT *, lag(activity_month) OVER by_user AS earlier, lead(activity_month) OVER by_user AS later,
           max(activity_month) OVER (PARTITION BY loaded_month) AS last_month
    FROM active
    WINDOW by_user AS (PARTITION BY loaded_month, user_id ORDER BY activity_month)
),
gains AS (
    SELECT loaded_month, activity_month, count(*) AS active_users,
           count(*) FILTER (earlier IS NULL) AS new_users,
           count(*) FILTER (earlier = activity_month - INTERVAL 1 MONTH) AS retained_users
    FROM steps GROUP BY ALL
),
losses AS (
    SELECT loaded_month, CAST(activity_month + INTERVAL 1 MONTH AS DATE) AS activity_month, count(*) AS churned_users
    FROM steps
    WHERE activity_month < last_month AND coalesce(later > activity_month + INTERVAL 1 MONTH, true)
    GROUP BY ALL
)
SELECT loaded_month, activity_month, coalesce(new_users, 0) AS new_users, coalesce(retained_users, 0) AS retained_users,
       coalesce(active_users - new_users - retained_users, 0) AS resurrected_users,
       coalesce(churned_users, 0) AS churned_users, coalesce(active_users, 0) AS active_users,
       (coalesce(active_users, 0) - coalesce(retained_users, 0)) / churned_users AS quick_ratio
FROM gains FULL JOIN losses USING (loaded_month, activity_month)
