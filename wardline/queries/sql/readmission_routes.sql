SELECT ward AS from_ward, next_ward AS to_ward, count(*) AS readmissions,
       count(*) FILTER (days_to_next_admission < 0) AS overlapping,
       count(*) FILTER (
           string_split(diagnosis_code, '.')[1] = string_split(next_diagnosis_code, '.')[1]
       ) AS same_category,
       avg(days_to_next_admission) FILTER (days_to_next_admission >= 0) AS avg_days_away
FROM (${ordered_stays})
WHERE patient_id IS NOT NULL AND days_to_next_admission <= 30
GROUP BY ward, next_ward
