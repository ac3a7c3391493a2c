SELECT event_id, patient_id, ward, admit_ts, prev_discharge_ts, days_since_last_discharge,
       coalesce(days_since_last_discharge <= 30, false) AS is_30day_readmission
FROM (${ordered_stays})
