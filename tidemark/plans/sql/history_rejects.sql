-- History rows that cannot become events, with the reason.
WITH h AS (
    SELECT user_id, activity_month,
           CASE WHEN user_id IS NULL OR user_id = '' THEN 'missing_user'
                WHEN NOT regexp_full_match(activity_month, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     OR try_cast(split_part(activity_month, '-', 1) || '-' || lpad(split_part(activity_month, '-', 2), 2, '0')
                                 || '-' || lpad(split_part(activity_month, '-', 3), 2, '0') AS DATE) IS NULL
                     THEN 'bad_date' END AS reason
    FROM history_rows
)
SELECT user_id, activity_month, reason FROM h WHERE reason IS NOT NULL
