WITH releases AS (
    SELECT *, date_diff('microsecond', start_ts, end_ts) / 60e6 AS duration
    FROM (${bed_status_spells})
    QUALIFY lead(status) OVER (PARTITION BY bed_id ORDER BY spell_no) = 'AVAILABLE'
)
SELECT CAST(date_trunc('month', end_ts) AS DATE) AS month_start, ward,
       count(*) FILTER (status = 'CLEANING') AS turnarounds,
       count(*) FILTER (status = 'OCCUPIED') AS skipped_cleanings,
       avg(duration) FILTER (status = 'CLEANING') AS avg_minutes,
       quantile_disc(duration, 0.9) FILTER (status = 'CLEANING') AS p90_minutes
FROM releases
WHERE status IN ('CLEANING', 'OCCUPIED')
GROUP BY ALL
