WITH bed_events AS (${fact_bed_utilization}), waits AS (
    SELECT admit_ts, (
        SELECT date_diff('microsecond', admit_ts, min(event_ts)) / 60e6
        FROM bed_events
        WHERE status = 'OCCUPIED' AND bed_events.patient_id = stay.patient_id
            AND event_ts BETWEEN admit_ts AND admit_ts + INTERVAL 24 HOURS
    ) AS wait
    FROM (${fact_admissions}) AS stay
    WHERE ward = 'Emergency' AND admit_ts IS NOT NULL
)
SELECT CAST(admit_ts AS DATE) AS report_date,
       count(*) AS er_admission_count,
       count(wait) AS bedded_count,
       avg(wait) AS avg_wait_minutes,
       quantile_disc(wait, 0.5) AS median_wait_minutes,
       quantile_disc(wait, 0.9) AS p90_wait_minutes
FROM waits
GROUP BY ALL
