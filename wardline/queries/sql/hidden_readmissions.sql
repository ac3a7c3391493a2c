WITH linked AS (
    SELECT *,
           lag(patient_id) OVER history AS prev_patient_id,
           date_diff(
               'second',
               date_trunc('second', lag(discharge_ts) OVER history),
               date_trunc('second', admit_ts)
           ) / 86400 AS linked_gap
    FROM (${ordered_stays}) JOIN (${duplicate_patient_groups}) USING (patient_id)
    WINDOW history AS (PARTITION BY master_patient_id ORDER BY admit_ts, event_id NULLS LAST)
)
SELECT event_id, patient_id, master_patient_id, ward, admit_ts, prev_patient_id,
       linked_gap AS days_since_last_discharge
FROM linked
WHERE linked_gap <= 30 AND NOT coalesce(linked.days_since_last_discharge <= 30, false)
