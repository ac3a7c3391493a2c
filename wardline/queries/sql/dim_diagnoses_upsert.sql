WITH deliveries AS (${old_and_new_diagnoses}),
     earlier AS (SELECT patient_id, stored FROM (${dim_diagnoses}) AS stored),
     merged AS (WITH bronze_diagnoses AS (FROM deliveries) FROM (${dim_diagnoses}))
SELECT merged.*,
       CASE
           WHEN stored IS NULL THEN 'inserted'
           WHEN stored IS DISTINCT FROM merged THEN 'updated'
           ELSE 'unchanged'
       END AS change_kind
FROM merged LEFT JOIN earlier ON merged.patient_id IS NOT DISTINCT FROM earlier.patient_id
