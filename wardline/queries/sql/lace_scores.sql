WITH stays AS (${fact_admissions}), records AS (${diagnosis_records}), measured AS (
    SELECT *, CAST(discharge_ts AS DATE) - CAST(admit_ts AS DATE) AS nights,
           (
               SELECT count(DISTINCT icd10_category) FROM records
               WHERE records.patient_id = stay.patient_id AND icd10_category <> ''
                   AND recorded_ts <= stay.discharge_ts
           ) AS categories,
           (
               SELECT count(*) FROM stays AS visit
               WHERE visit.patient_id = stay.patient_id AND visit.is_er_admission
                   AND visit.admit_ts < stay.admit_ts
                   AND visit.admit_ts >= stay.admit_ts - INTERVAL 180 DAYS
           ) AS visits
    FROM stays AS stay
    WHERE patient_id IS NOT NULL AND discharge_ts >= admit_ts
)
SELECT event_id, patient_id, ward,
       CASE WHEN nights >= 14 THEN 7 WHEN nights >= 7 THEN 5 ELSE least(nights, 4) END
           AS length_points,
       if(is_er_admission, 3, 0) AS acuity_points,
       if(categories >= 5, 5, greatest(categories - 1, 0)) AS comorbidity_points,
       least(visits, 4) AS visit_points,
       length_points + acuity_points + comorbidity_points + visit_points AS points,
       points >= 10 AS is_high_risk
FROM measured
