WITH cells AS (
    SELECT table_name, column_name,
           event ->> column_name AS stored,
           (CASE WHEN json_valid(raw_json) THEN raw_json END) ->> column_name AS sent,
           CASE
               WHEN column_name = 'age' THEN '0'
               WHEN column_name IN ('patient_name', 'diagnosis_desc') THEN ''
           END AS fallback
    FROM (SELECT *, unnest(json_keys(event)) AS column_name FROM (${all_deliveries}))
), declared AS (
    SELECT table_name, column_name
    FROM information_schema.columns
    WHERE starts_with(table_name, 'bronze_') AND column_name NOT IN ('raw_json', 'loaded_at')
)
SELECT table_name, column_name,
       count(cells.table_name) AS row_count,
       count(cells.table_name) FILTER (sent IS NULL) AS absent_count,
       count(*) FILTER (stored IS DISTINCT FROM coalesce(sent, fallback)) AS mismatch_count,
       count(*) FILTER (stored = 'None' AND sent IS DISTINCT FROM 'None') AS none_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
