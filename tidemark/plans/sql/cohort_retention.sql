-- Each cohort's active users in every month since its first.
WITH activity AS (
    SELECT DISTINCT actor_login AS user_id,
           CAST(date_trunc('month', timezone('UTC', event_created_at)) AS DATE) AS activity_month
    FROM raw_events
    WHERE event_type IN ('PushEvent', 'PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent', 'PullRequestReviewEvent')
      AND actor_login NOT ILIKE '%[bot]%'
),
members AS (SELECT user_id, min(activity_month) AS cohort_month FROM activity GROUP BY user_id),
spine AS (
    SELECT CAST(unnest(generate_series(min(activity_month), max(activity_month), INTERVAL 1 MONTH)) AS DATE) AS activity_month
    FROM activity
)
SELECT m.cohort_month, s.activity_month, count(DISTINCT m.user_id) AS cohort_users, count(a.user_id) AS active_users,
       count(a.user_id) / count(DISTINCT m.user_id) AS retention
FROM members m
JOIN spine s ON s.activity_month >= m.cohort_month
LEFT JOIN activity a ON a.user_id = m.user_id AND a.activity_month = s.activity_month
GROUP BY ALL
