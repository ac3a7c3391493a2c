SELECT event_id,
       CASE
           WHEN discharge_ts < TIMESTAMP '2025-04-01' THEN 'train'
           WHEN date_trunc('month', discharge_ts) = TIMESTAMP '2025-05-01' THEN 'test'
           ELSE 'other'
       END AS data_split,
       coalesce(days_to_next_admission <= 30, false) AS readmitted
FROM (${ordered_stays})
WHERE patient_id IS NOT NULL AND length_of_stay_hours >= 0
