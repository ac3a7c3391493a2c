SELECT *,
       date_diff('second', date_trunc('second', admit_ts), date_trunc('second', discharge_ts))
           / 3600 AS length_of_stay_hours,
       ward = 'Emergency' AS is_er_admission
FROM (
    SELECT * EXCLUDE (discharge_ts),
           first_copy.discharge_ts AS discharge_text,
           (SELECT ${event_time} FROM (SELECT admit_timestamp AS text)) AS admit_ts,
           (SELECT ${event_time} FROM (SELECT first_copy.discharge_ts AS text)) AS discharge_ts
    FROM (
        SELECT * FROM bronze_admissions
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at, raw_json) = 1
    ) AS first_copy
)
