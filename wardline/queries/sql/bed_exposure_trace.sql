WITH RECURSIVE sources AS (
    SELECT patient_id, min(${event_time}) AS onset
    FROM (SELECT *, recorded_at AS text FROM bronze_diagnoses)
    WHERE patient_id IS NOT NULL AND starts_with(icd10_category, 'A')
    GROUP BY patient_id
    HAVING onset IS NOT NULL
), handovers AS (
    SELECT lag(patient_id) OVER history AS giver, patient_id AS taker, event_ts
    FROM (${fact_bed_utilization})
    WHERE status = 'OCCUPIED'
        AND bed_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW history AS (PARTITION BY bed_id ORDER BY event_ts, event_id NULLS LAST)
    QUALIFY giver <> taker AND event_ts <= lag(event_ts) OVER history + INTERVAL 7 DAYS
), chains AS (
    SELECT patient_id, 0 AS hops, onset AS exposed_ts FROM sources
    UNION
    SELECT taker, hops + 1, event_ts
    FROM chains JOIN handovers ON giver = patient_id AND event_ts > exposed_ts
    WHERE hops < 4
)
FROM chains
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY hops, exposed_ts) = 1
