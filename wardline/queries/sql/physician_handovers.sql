SELECT prev_physician_id AS giver, physician_id AS taker, patient_id
FROM (${ordered_stays})
WHERE patient_id IS NOT NULL AND prev_physician_id <> physician_id
