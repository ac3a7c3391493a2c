WITH deliveries AS (${old_and_new_admissions}),
     earlier AS (SELECT *, true AS was_stored FROM (${dim_patients})),
     merged AS (WITH bronze_admissions AS (FROM deliveries) FROM (${dim_patients}))
SELECT merged.* EXCLUDE (updated_at),
       CASE
           WHEN was_stored IS NULL THEN 'inserted'
           WHEN (merged.patient_name, merged.age, merged.gender, merged.insurance_type)
               IS DISTINCT FROM
               (earlier.patient_name, earlier.age, earlier.gender, earlier.insurance_type)
               THEN 'updated'
           ELSE 'unchanged'
       END AS change_kind
FROM merged LEFT JOIN earlier ON merged.patient_id IS NOT DISTINCT FROM earlier.patient_id
