-- Human contributions: the five contribution types, logins containing [bot] in any case removed.
SELECT event_id, event_type, actor_login, repo_name, event_created_at, ingested_at
FROM raw_events
WHERE event_type IN ('PushEvent', 'PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent', 'PullRequestReviewEvent')
  AND actor_login NOT ILIKE '%[bot]%'
