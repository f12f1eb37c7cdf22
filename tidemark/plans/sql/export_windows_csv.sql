-- The stored windows as the export holds them: times to the whole second.
SELECT window_start, window_end, total_events, unique_active_users,
       date_trunc('second', computed_at) AS computed_at
FROM window_aggregates
