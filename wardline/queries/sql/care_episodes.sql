WITH marked AS (
    SELECT *,
           coalesce(admit_ts > max(discharge_ts) OVER (
               PARTITION BY patient_id ORDER BY admit_ts, event_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), true) AS is_new
    FROM (${fact_admissions})
    WHERE patient_id IS NOT NULL AND discharge_ts >= admit_ts
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY patient_id ORDER BY admit_ts) AS episode
    FROM marked
)
SELECT patient_id, CAST(episode AS INTEGER) AS episode_no,
       min(admit_ts) AS start_ts, max(discharge_ts) AS end_ts,
       count(*) AS stays, count(DISTINCT ward) AS wards
FROM numbered
GROUP BY ALL
