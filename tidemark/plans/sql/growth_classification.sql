-- Status of every user in every calendar month (dense, null statuses kept).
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
steps AS (
    SELECT user_id, activity_month,
           lag(activity_month) OVER by_user AS earlier,
           lead(activity_month) OVER by_user AS later
    FROM ua
    WINDOW by_user AS (PARTITION BY user_id ORDER BY activity_month)
),
labelled AS (
    SELECT user_id, activity_month, 'new' AS status FROM steps WHERE earlier IS NULL
    UNION ALL
    SELECT user_id, activity_month, 'retained' FROM steps WHERE earlier = activity_month - INTERVAL 1 MONTH
    UNION ALL
    SELECT user_id, activity_month, 'resurrected' FROM steps WHERE earlier < activity_month - INTERVAL 1 MONTH
    UNION ALL
    SELECT user_id, CAST(activity_month + INTERVAL 1 MONTH AS DATE), 'churned' FROM steps
    WHERE activity_month < (SELECT max(activity_month) FROM ua)
      AND coalesce(later > activity_month + INTERVAL 1 MONTH, true)
)
SELECT user_id, activity_month, CAST(coalesce(status <> 'churned', false) AS INTEGER) AS is_active, status
FROM (SELECT DISTINCT user_id FROM ua) CROSS JOIN spine LEFT JOIN labelled USING (user_id, activity_month)
