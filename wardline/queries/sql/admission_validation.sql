WITH stays AS (${full_stays})
SELECT event_id, 'no_event_id' AS rule_name, event_id AS bad_value
FROM stays WHERE coalesce(event_id, '') IN ('', 'None')
UNION ALL
SELECT event_id, 'no_patient', patient_id FROM stays WHERE coalesce(patient_id, '') IN ('', 'None')
UNION ALL
SELECT event_id, 'bad_admit_time', admit_timestamp FROM stays WHERE admit_ts IS NULL
UNION ALL
SELECT event_id, 'bad_discharge_time', discharge_text
FROM stays WHERE discharge_text IS NOT NULL AND discharge_ts IS NULL
UNION ALL
SELECT event_id, 'implausible_stay', discharge_text
FROM stays WHERE length_of_stay_hours NOT BETWEEN 0 AND 8760
UNION ALL
SELECT event_id, 'bad_age', CAST(age AS VARCHAR)
FROM stays WHERE coalesce(age, 0) NOT BETWEEN 1 AND 120
UNION ALL
SELECT event_id, 'unknown_code', diagnosis_code
FROM stays ANTI JOIN diagnosis_codes USING (diagnosis_code)
