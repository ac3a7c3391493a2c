WITH events AS (
    SELECT table_name, loaded_at, ${event_time} AS event_ts
    FROM (${all_deliveries})
    QUALIFY row_number() OVER (PARTITION BY table_name, event_id ORDER BY loaded_at, raw_json) = 1
)
SELECT table_name, CAST(event_ts AS DATE) AS event_date,
       count(*) AS event_count,
       count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (loaded_at >= CAST(event_ts AS DATE) + INTERVAL 30 HOURS) AS missed_refresh,
       quantile_disc(delay, 0.5) AS median_delay_seconds,
       max(delay) AS max_delay_seconds
FROM (SELECT *, date_diff('microsecond', event_ts, loaded_at) / 1e6 AS delay FROM events)
WHERE event_ts IS NOT NULL
GROUP BY ALL
