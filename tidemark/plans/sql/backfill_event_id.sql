-- The placeholder id of every distinct (user, date text) pair.
SELECT DISTINCT user_id, activity_month,
       'bf_' || substr(sha1('backfill-' || user_id || '-' || activity_month), 1, 16) AS event_id
FROM history_rows
WHERE user_id IS NOT NULL AND activity_month IS NOT NULL
