-- The log rewritten by month holds exactly the stored rows.
SELECT event_id, event_type, actor_login, repo_name, event_created_at, ingested_at FROM raw_events
