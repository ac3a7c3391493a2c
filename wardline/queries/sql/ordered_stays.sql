SELECT *,
       date_diff('second', date_trunc('second', prev_discharge_ts), date_trunc('second', admit_ts))
           / 86400 AS days_since_last_discharge,
       date_diff('second', date_trunc('second', discharge_ts), date_trunc('second', next_admit_ts))
           / 86400 AS days_to_next_admission
FROM (
    SELECT *,
           lag(discharge_ts) OVER history AS prev_discharge_ts,
           lag(physician_id) OVER history AS prev_physician_id,
           lead(admit_ts) OVER history AS next_admit_ts,
           lead(ward) OVER history AS next_ward,
           lead(diagnosis_code) OVER history AS next_diagnosis_code
    FROM (${fact_admissions})
    WHERE admit_ts IS NOT NULL
    WINDOW history AS (PARTITION BY patient_id ORDER BY admit_ts, event_id NULLS LAST)
)
