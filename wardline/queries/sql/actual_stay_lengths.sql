SELECT event_id,
       CASE
           WHEN NOT coalesce(length_of_stay_hours BETWEEN 0 AND 8760, false) THEN 'other'
           WHEN discharge_ts < TIMESTAMP '2025-05-01' THEN 'train'
           WHEN admit_ts >= TIMESTAMP '2025-05-01' THEN 'test'
           ELSE 'other'
       END AS data_split,
       CASE WHEN length_of_stay_hours BETWEEN 0 AND 8760 THEN length_of_stay_hours END
           AS actual_hours
FROM (${fact_admissions})
WHERE admit_ts IS NOT NULL
