SELECT patient_id, count(*) AS stays, avg(length_of_stay_hours) AS avg_los_hours,
       count(*) FILTER (ward = 'Emergency') / count(*) AS er_share
FROM (${fact_admissions})
WHERE patient_id IS NOT NULL AND length_of_stay_hours BETWEEN 0 AND 8760
GROUP BY patient_id
