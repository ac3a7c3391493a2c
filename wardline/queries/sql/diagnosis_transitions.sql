WITH steps AS (
    SELECT patient_id, icd10_category AS from_category,
           lead(icd10_category) OVER history AS to_category,
           date_diff('microsecond', recorded_ts, lead(recorded_ts) OVER history) / 3600e6 AS gap
    FROM (${diagnosis_records})
    WHERE patient_id IS NOT NULL AND recorded_ts IS NOT NULL AND icd10_category IS NOT NULL
    WINDOW history AS (PARTITION BY patient_id ORDER BY recorded_ts, event_id NULLS LAST)
)
SELECT from_category, to_category,
       count(*) AS transitions,
       count(DISTINCT patient_id) AS patients,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS share_pct,
       avg(gap) AS avg_gap_hours
FROM steps
WHERE to_category IS NOT NULL
GROUP BY from_category, to_category
