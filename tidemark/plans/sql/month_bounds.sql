-- First and last activity month.
WITH ua AS (
    SELECT DISTINCT actor_login AS user_id,
           CAST(date_trunc('month', timezone('UTC', event_created_at)) AS DATE) AS activity_month
    FROM raw_events
    WHERE event_type IN ('PushEvent', 'PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent', 'PullRequestReviewEvent')
      AND actor_login NOT ILIKE '%[bot]%'
)
SELECT min(activity_month) AS min_month, max(activity_month) AS max_month FROM ua
