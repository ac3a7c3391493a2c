SELECT physician_id,
       count(DISTINCT patient_id) AS total_patients_treated,
       count(DISTINCT ward) AS wards_worked_in,
       min(admit_timestamp) AS first_activity,
       max(admit_timestamp) AS last_activity
FROM bronze_admissions
GROUP BY physician_id
