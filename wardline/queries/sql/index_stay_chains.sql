WITH RECURSIVE stays AS (
    SELECT event_id, patient_id,
           date_trunc('second', admit_ts) AS admitted,
           date_trunc('second', discharge_ts) + INTERVAL 30 DAYS AS period_end,
           row_number() OVER (PARTITION BY patient_id ORDER BY admit_ts, event_id NULLS LAST)
               AS stay_no
    FROM (${fact_admissions})
    WHERE patient_id IS NOT NULL AND discharge_ts >= admit_ts
), walk AS (
    SELECT event_id, patient_id, stay_no, period_end, event_id AS index_event_id, 0 AS return_no
    FROM stays
    WHERE stay_no = 1
    UNION ALL
    SELECT stays.event_id, stays.patient_id, stays.stay_no,
           if(admitted > walk.period_end, stays.period_end, walk.period_end),
           if(admitted > walk.period_end, stays.event_id, index_event_id),
           if(admitted > walk.period_end, 0, return_no + 1)
    FROM walk JOIN stays ON stays.patient_id = walk.patient_id AND stays.stay_no = walk.stay_no + 1
)
SELECT event_id, patient_id, return_no = 0 AS is_index, index_event_id, return_no FROM walk
