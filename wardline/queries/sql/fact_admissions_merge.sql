WITH stored AS (${fact_admissions}),
     arrived AS (WITH bronze_admissions AS (${ingest_admissions}) FROM (${fact_admissions}))
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT *, true
FROM arrived ANTI JOIN stored ON arrived.event_id IS NOT DISTINCT FROM stored.event_id
