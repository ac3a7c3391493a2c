SELECT event_id, patient_id, physician_id, ward, diagnosis_code, insurance_type,
       admit_ts, discharge_ts, length_of_stay_hours, is_er_admission
FROM (${full_stays})
