WITH periods AS (
    SELECT *, least(next_event_ts, event_ts + INTERVAL 30 DAYS, TIMESTAMP '2025-07-01') AS until
    FROM (${ordered_bed_events})
), by_day AS (
    SELECT *, unnest(range(date_trunc('day', event_ts), until, INTERVAL 1 DAY)) AS midnight
    FROM periods
    WHERE until > event_ts
), held AS (
    SELECT *,
           date_diff('microsecond', greatest(event_ts, midnight),
                     least(until, midnight + INTERVAL 1 DAY)) AS micros
    FROM by_day
)
SELECT CAST(midnight AS DATE) AS report_date, ward,
       count(DISTINCT bed_id) AS beds,
       sum(micros) / 3600e6 AS tracked_hours,
       coalesce(sum(micros) FILTER (status = 'OCCUPIED'), 0) / 3600e6 AS occupied_hours,
       100 * occupied_hours / tracked_hours AS occupancy_pct
FROM held
GROUP BY midnight, ward
