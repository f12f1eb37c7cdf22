-- Stored windows starting within one day of the latest window end.
SELECT window_start, window_end, total_events, unique_active_users, computed_at
FROM window_aggregates
WHERE window_start >= (SELECT max(window_end) FROM window_aggregates) - INTERVAL 1 DAY
