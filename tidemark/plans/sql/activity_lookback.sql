-- The grid with activity in the previous calendar month and in any earlier month.
WITH ua AS (
    SELECT DISTINCT actor_login AS user_id,
           CAST(date_trunc('month', timezone('UTC', event_created_at)) AS DATE) AS activity_month
    FROM raw_events
    WHERE event_type IN ('PushEvent', 'PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent', 'PullRequestReviewEvent')
      AND actor_login NOT ILIKE '%[bot]%'
),
bounds AS (SELECT min(activity_month) AS min_month, max(activity_month) AS max_month FROM ua),
spine AS (
    SELECT CAST(unnest(generate_series(min_month, max_month, INTERVAL 1 MONTH)) AS DATE) AS activity_month
    FROM bounds
),
grid AS (
    SELECT u.user_id, s.activity_month,
           CASE WHEN EXISTS (SELECT 1 FROM ua a WHERE a.user_id = u.user_id AND a.activity_month = s.activity_month)
                THEN 1 ELSE 0 END AS is_active
    FROM (SELECT DISTINCT user_id FROM ua) u, spine s
),
lookback AS (
    SELECT g.user_id, g.activity_month, g.is_active,
           CASE WHEN g.activity_month = b.min_month THEN NULL
                WHEN EXISTS (SELECT 1 FROM ua a WHERE a.user_id = g.user_id
                             AND a.activity_month = CAST(g.activity_month - INTERVAL 1 MONTH AS DATE)) THEN 1 ELSE 0 END
               AS active_last_month,
           CASE WHEN g.activity_month = b.min_month THEN NULL
                WHEN EXISTS (SELECT 1 FROM ua a WHERE a.user_id = g.user_id
                             AND a.activity_month < g.activity_month) THEN 1 ELSE 0 END
               AS active_any_month_before
    FROM grid g, bounds b
)
SELECT user_id, activity_month, CAST(is_active AS INTEGER) AS is_active,
       CAST(active_last_month AS INTEGER) AS active_last_month,
       CAST(active_any_month_before AS INTEGER) AS active_any_month_before
FROM lookback
