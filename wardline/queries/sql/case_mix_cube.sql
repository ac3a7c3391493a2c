WITH banded AS (
    SELECT stay.*,
           CASE
               WHEN age BETWEEN 1 AND 44 THEN 'under_45'
               WHEN age BETWEEN 45 AND 64 THEN '45_to_64'
               WHEN age BETWEEN 65 AND 120 THEN '65_plus'
               ELSE 'unknown'
           END AS age_band
    FROM (${fact_admissions}) AS stay LEFT JOIN (${dim_patients}) USING (patient_id)
)
SELECT CAST(grouping(ward, insurance_type, age_band) AS INTEGER) AS total_level,
       ward, insurance_type, age_band,
       count(*) AS stays,
       count(DISTINCT patient_id) AS patients,
       avg(length_of_stay_hours) FILTER (length_of_stay_hours BETWEEN 0 AND 8760) AS avg_los_hours
FROM banded
GROUP BY CUBE (ward, insurance_type, age_band)
HAVING count(*) > 0
