-- Runs of events of one user that follow each other within ten minutes.
WITH ordered AS (
    SELECT actor_login AS user_id, event_type, event_created_at AS happened,
           lag(event_created_at) OVER (PARTITION BY actor_login ORDER BY event_created_at) AS previous
    FROM raw_events
    WHERE event_type IN ('PushEvent', 'PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent', 'PullRequestReviewEvent')
      AND actor_login NOT ILIKE '%[bot]%' AND NOT starts_with(event_id, 'bf_')
),
runs AS (
    SELECT *, count(*) FILTER (previous IS NULL OR happened > previous + INTERVAL 10 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY happened) AS run
    FROM ordered
)
SELECT user_id, min(happened) AS burst_start, max(happened) AS burst_end, count(*) AS events,
       count(*) FILTER (event_type IN ('IssueCommentEvent', 'PullRequestReviewEvent')) AS comments_and_reviews
FROM runs
GROUP BY user_id, run
HAVING count(*) > 1
