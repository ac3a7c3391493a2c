WITH counts AS (
    SELECT 'dim_patients' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (${dim_patients})
    UNION ALL BY NAME
    SELECT 'dim_diagnoses' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (${dim_diagnoses})
    UNION ALL BY NAME
    SELECT 'dim_physicians' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (${dim_physicians})
    UNION ALL BY NAME
    SELECT 'fact_admissions' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (${fact_admissions})
    UNION ALL BY NAME
    SELECT 'fact_bed_utilization' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (${fact_bed_utilization})
)
SELECT table_name, column_name, row_count, filled_count
FROM counts UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
