-- Every month's counts from the events stored by its end, and from all.
WITH activity AS (
    SELECT actor_login AS user_id,
           CAST(date_trunc('month', timezone('UTC', event_created_at)) AS DATE) AS activity_month,
           min(timezone('UTC', ingested_at)) AS stored
    FROM raw_events
    WHERE event_type IN ('PushEvent', 'PullRequestEvent', 'IssuesEvent', 'IssueCommentEvent', 'PullRequestReviewEvent')
      AND actor_login NOT ILIKE '%[bot]%'
    GROUP BY ALL
),
spine AS (
    SELECT CAST(unnest(generate_series(min(activity_month), max(activity_month), INTERVAL 1 MONTH)) AS DATE) AS closing
    FROM activity
),
seen AS (
    SELECT closing, 'close' AS view, user_id, activity_month
    FROM spine JOIN activity ON stored < closing + INTERVAL 1 MONTH
    UNION ALL
    SELECT closing, 'now', user_id, activity_month FROM spine CROSS JOIN activity
),
ends AS (SELECT closing, view, max(activity_month) AS last_month FROM seen GROUP BY ALL),
people AS (
    SELECT closing, view, user_id,
           bool_or(activity_month = closing) AS here,
           bool_or(activity_month = closing - INTERVAL 1 MONTH) AS just_before,
           bool_or(activity_month < closing) AS ever_before
    FROM seen
    GROUP BY ALL
),
statuses AS (
    SELECT closing, view, unnest(list_filter([
        if(here AND NOT ever_before, 'new', NULL),
        if(here AND just_before, 'retained', NULL),
        if(here AND ever_before AND NOT just_before, 'resurrected', NULL),
        if(NOT here AND just_before AND closing <= last_month, 'churned', NULL),
        if(here, 'active', NULL)], lambda s: s IS NOT NULL)) AS status
    FROM people JOIN ends USING (closing, view)
)
SELECT closing AS activity_month, names.status,
       count(*) FILTER (view = 'close') AS users_at_close, count(*) FILTER (view = 'now') AS users_now
FROM spine
CROSS JOIN (SELECT unnest(['new', 'retained', 'resurrected', 'churned', 'active']) AS status) names
LEFT JOIN statuses USING (closing, status)
GROUP BY ALL
