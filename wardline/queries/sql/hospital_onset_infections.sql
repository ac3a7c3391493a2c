WITH onsets AS (
    SELECT patient_id, icd10_category, min(recorded_ts) AS recorded_ts
    FROM (${diagnosis_records})
    WHERE icd10_category LIKE 'A%'
    GROUP BY ALL
), latest_stays AS (
    FROM onsets JOIN (${fact_admissions}) USING (patient_id)
    WHERE admit_ts <= recorded_ts
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, icd10_category
        ORDER BY admit_ts DESC, discharge_ts DESC NULLS FIRST, event_id DESC NULLS LAST
    ) = 1
)
SELECT patient_id, icd10_category, recorded_ts, event_id AS stay_event_id, ward,
       date_diff('microsecond', admit_ts, recorded_ts) / 86400e6 AS days_in_hospital,
       ${is_unidentified} AS unidentified
FROM latest_stays
WHERE recorded_ts BETWEEN admit_ts + INTERVAL 48 HOURS AND coalesce(discharge_ts, 'infinity')
