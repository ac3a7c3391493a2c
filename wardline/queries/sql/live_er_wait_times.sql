WITH bronze_admissions AS (${ingest_admissions})
FROM (${kpi_er_wait_times})
