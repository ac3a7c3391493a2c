SELECT icd10_category,
       CASE
           WHEN diagnoses.patient_id IS NULL THEN 'no_diagnosis'
           WHEN diagnosis_was_revised THEN 'revised'
           WHEN NOT diagnosis_was_revised THEN 'unchanged'
           ELSE 'unknown'
       END AS revision,
       count(DISTINCT flags.patient_id) AS patients,
       count(*) AS total_admissions,
       count(*) FILTER (is_30day_readmission) AS readmissions_30day,
       100 * count(*) FILTER (is_30day_readmission) / count(*) AS readmission_rate_pct
FROM (${readmission_flags}) AS flags LEFT JOIN (${dim_diagnoses}) AS diagnoses USING (patient_id)
WHERE flags.patient_id IS NOT NULL
GROUP BY ALL
