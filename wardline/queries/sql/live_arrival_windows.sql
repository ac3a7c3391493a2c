WITH placed AS (
    SELECT *, time_bucket(INTERVAL 2 HOURS, admit_ts) - to_hours(unnest([0, 2, 4])) AS window_start
    FROM (${fact_admissions})
    WHERE admit_ts IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 6 HOURS AS window_end, ward,
       count(*) AS admissions, count(DISTINCT patient_id) AS patients
FROM placed
GROUP BY ALL
