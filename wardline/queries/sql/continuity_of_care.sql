-- Compares every two stays of a patient.
WITH stays AS (
    SELECT patient_id, physician_id, row_number() OVER (ORDER BY event_id) AS place,
           count(*) OVER (PARTITION BY patient_id, physician_id) AS attended
    FROM (${fact_admissions})
    WHERE patient_id IS NOT NULL AND physician_id IS NOT NULL
)
SELECT one.patient_id, count(DISTINCT one.place) AS stays,
       count(DISTINCT one.physician_id) AS physicians,
       first(one.physician_id ORDER BY one.attended DESC, one.physician_id) AS usual_physician_id,
       max(one.attended) / count(DISTINCT one.place) AS usual_share,
       avg(CAST(one.physician_id = other.physician_id AS INTEGER)) AS continuity
FROM stays AS one JOIN stays AS other
    ON one.patient_id = other.patient_id AND one.place <> other.place
GROUP BY one.patient_id
HAVING count(DISTINCT one.place) >= 3
