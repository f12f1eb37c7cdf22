-- The monthly growth summary as exported.
WITH ua AS (
    SELECT DISTINCT actor_login AS user_id,
           CAST(date_trunc('month', timezone('UTC', event_created_at)) AS DATE) AS activity_month
    FROM raw_events
    WHERE event_type IN ('PushEvent', 'PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent', 'PullRequestReviewEvent')
      AND actor_login NOT ILIKE '%[bot]%'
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
),
final AS (
    SELECT activity_month,
           count(*) FILTER (status = 'new') AS new_users,
           count(*) FILTER (status = 'retained') AS retained_users,
           count(*) FILTER (status = 'resurrected') AS resurrected_users,
           count(*) FILTER (status = 'churned') AS churned_users,
           count(*) FILTER (status <> 'churned') AS active_users,
           (new_users + resurrected_users) / NULLIF(churned_users, 0) AS quick_ratio
    FROM labelled
    GROUP BY activity_month
)
SELECT activity_month, new_users, retained_users, resurrected_users, churned_users, active_users, quick_ratio
FROM final
ORDER BY activity_month
