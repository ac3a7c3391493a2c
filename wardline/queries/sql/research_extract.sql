SELECT sha256('study-one:' || patient_id) AS patient_key, admit_year, ward, gender, age_band,
       string_split(diagnosis_code, '.')[1] AS diagnosis_category,
       CAST(if(length_of_stay_hours >= 0, floor(length_of_stay_hours / 24), NULL) AS INTEGER)
           AS stay_days,
       is_30day_readmission
FROM (
    SELECT stay.*, is_30day_readmission, year(stay.admit_ts) AS admit_year,
           if(age BETWEEN 1 AND 120, least(age // 10 * 10, 90), NULL) AS age_band
    FROM (${full_stays}) AS stay JOIN (${readmission_flags}) AS flagged
        ON flagged.event_id IS NOT DISTINCT FROM stay.event_id
    WHERE stay.patient_id IS NOT NULL
)
QUALIFY count(DISTINCT patient_id) OVER (PARTITION BY admit_year, ward, gender, age_band) >= 5
