-- Placeholder push events of the valid history rows.
WITH h AS (
    SELECT user_id, activity_month,
           CASE WHEN user_id IS NULL OR user_id = '' THEN 'missing_user'
                WHEN NOT regexp_full_match(activity_month, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     OR try_cast(split_part(activity_month, '-', 1) || '-' || lpad(split_part(activity_month, '-', 2), 2, '0')
                                 || '-' || lpad(split_part(activity_month, '-', 3), 2, '0') AS DATE) IS NULL
                     THEN 'bad_date' END AS reason
    FROM history_rows
)
SELECT DISTINCT 'bf_' || substr(sha1('backfill-' || user_id || '-' || activity_month), 1, 16) AS event_id,
       'PushEvent' AS event_type, user_id AS actor_login, 'arbor-labs/canopy' AS repo_name,
       CAST(CAST(split_part(activity_month, '-', 1) || '-' || lpad(split_part(activity_month, '-', 2), 2, '0')
                 || '-' || lpad(split_part(activity_month, '-', 3), 2, '0') AS DATE) AS TIMESTAMPTZ) AS event_created_at
FROM h WHERE reason IS NULL
