-- One backfill run: valid rows, rejected rows, ids new to the log, and the log's size after.
WITH h AS (
    SELECT user_id, activity_month,
           CASE WHEN user_id IS NULL OR user_id = '' THEN 'missing_user'
                WHEN NOT regexp_full_match(activity_month, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     OR try_cast(split_part(activity_month, '-', 1) || '-' || lpad(split_part(activity_month, '-', 2), 2, '0')
                                 || '-' || lpad(split_part(activity_month, '-', 3), 2, '0') AS DATE) IS NULL
                     THEN 'bad_date' END AS reason
    FROM history_rows
),
hist_events AS (
SELECT DISTINCT 'bf_' || substr(sha1('backfill-' || user_id || '-' || activity_month), 1, 16) AS event_id,
       'PushEvent' AS event_type, user_id AS actor_login, 'arbor-labs/canopy' AS repo_name,
       CAST(CAST(split_part(activity_month, '-', 1) || '-' || lpad(split_part(activity_month, '-', 2), 2, '0')
                 || '-' || lpad(split_part(activity_month, '-', 3), 2, '0') AS DATE) AS TIMESTAMPTZ) AS event_created_at
FROM h WHERE reason IS NULL
),
inserted AS (SELECT count(*) AS n FROM hist_events WHERE event_id NOT IN (SELECT event_id FROM raw_events))
SELECT CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS prepared,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected,
       CAST((SELECT n FROM inserted) AS BIGINT) AS inserted,
       CAST((SELECT count(*) FROM raw_events) + (SELECT n FROM inserted) AS BIGINT) AS total
FROM h
