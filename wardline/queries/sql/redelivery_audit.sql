SELECT table_name, event_id,
       count(*) AS copies,
       count(DISTINCT event) AS versions,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       count(DISTINCT event) FILTER (load_rank = 1) > 1 AS first_load_tied
FROM (
    SELECT *, rank() OVER (PARTITION BY table_name, event_id ORDER BY loaded_at) AS load_rank
    FROM (${all_deliveries})
)
WHERE event_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
