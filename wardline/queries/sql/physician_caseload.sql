WITH stays AS (
    SELECT physician_id, discharge_ts IS NULL AS is_open,
           coalesce(discharge_ts, TIMESTAMP '2025-07-01') > admit_ts + INTERVAL 365 DAYS AS too_long,
           greatest(admit_ts, TIMESTAMP '2025-01-01') AS begins,
           least(discharge_ts, TIMESTAMP '2025-07-01') AS ends
    FROM (${fact_admissions})
    WHERE physician_id IS NOT NULL AND admit_ts IS NOT NULL AND begins < ends
), presence AS (
    SELECT *, greatest(begins, midnight) AS since, least(ends, midnight + INTERVAL 1 DAY) AS until,
           date_diff('microsecond', since, until) / 3600e6 AS spent
    FROM (
        SELECT *, unnest(range(date_trunc('day', begins), ends, INTERVAL 1 DAY)) AS midnight
        FROM stays
    )
)
SELECT physician_id, CAST(date_trunc('month', midnight) AS DATE) AS month_start,
       count(DISTINCT midnight) AS days_with_patients,
       max((
           SELECT count(*) FROM presence AS other
           WHERE other.physician_id = stay.physician_id AND other.midnight = stay.midnight
               AND other.since <= stay.since AND stay.since < other.until
       )) AS peak_caseload,
       sum(spent) AS patient_hours,
       sum(if(is_open, spent, 0)) AS open_stay_hours,
       sum(if(too_long, spent, 0)) AS implausible_hours
FROM presence AS stay
GROUP BY physician_id, month_start
