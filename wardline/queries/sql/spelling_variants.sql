WITH spellings AS (
    SELECT column_name, event ->> column_name AS spelling, count(*) AS row_count
    FROM (
        SELECT event, unnest(
            ['patient_id', 'gender', 'ward', 'status', 'diagnosis_code', 'insurance_type']
        ) AS column_name
        FROM (${all_deliveries})
    )
    WHERE spelling IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       first_value(spelling) OVER alike AS usual_spelling,
       first_value(row_count) OVER alike AS usual_row_count
FROM spellings
WINDOW alike AS (
    PARTITION BY column_name, lower(trim(spelling, ' '))
    ORDER BY spelling <> trim(spelling, ' '), row_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
