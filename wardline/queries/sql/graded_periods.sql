SELECT *, greatest(if(doubtful, stale, event_ts), TIMESTAMP '2025-01-01') AS period_start,
       if(doubtful, held_until, least(held_until, stale)) AS period_end
FROM (
    SELECT *, event_ts + INTERVAL 30 DAYS AS stale, unnest([false, true]) AS doubtful
    FROM (${held_statuses})
)
WHERE period_start < period_end
