WITH counts AS (
    SELECT 'bronze_admissions' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM bronze_admissions
    UNION ALL BY NAME
    SELECT 'bronze_bed_events' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM bronze_bed_events
    UNION ALL BY NAME
    SELECT 'bronze_diagnoses' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM bronze_diagnoses
), filled AS (
    FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
)
SELECT table_name, column_name, ordinal_position AS ordinal,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'timestamp' END
           AS data_type,
       row_count, row_count - filled AS null_count
FROM filled JOIN information_schema.columns USING (table_name, column_name)
