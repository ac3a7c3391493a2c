WITH bronze_bed_events AS (${ingest_bed_events})
FROM (${kpi_bed_utilization})
