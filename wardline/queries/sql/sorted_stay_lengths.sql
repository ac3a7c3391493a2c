SELECT grouping(ward, icd10_category) AS total_level, ward, icd10_category,
       list_sort(list(length_of_stay_hours)) AS lengths
FROM (SELECT *, split_part(diagnosis_code, '.', 1) AS icd10_category FROM (${fact_admissions}))
WHERE length_of_stay_hours >= 0
GROUP BY ROLLUP (ward, icd10_category)
