WITH contacts AS (
    SELECT CAST(date_trunc('month', ${event_time}) AS DATE) AS month_start, ward, patient_id
    FROM (
        SELECT admit_timestamp AS text, ward, patient_id FROM bronze_admissions
        UNION ALL
        SELECT event_timestamp, ward, patient_id FROM bronze_bed_events
    )
)
SELECT grouping(month_start, ward) AS total_level, month_start, ward,
       count(*) AS row_count, count(DISTINCT patient_id) AS patients
FROM contacts
WHERE patient_id IS NOT NULL AND month_start IS NOT NULL
GROUP BY CUBE (month_start, ward)
