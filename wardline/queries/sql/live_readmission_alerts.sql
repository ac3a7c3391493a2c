WITH deliveries AS (${old_and_new_admissions}),
     flags AS (WITH bronze_admissions AS (FROM deliveries) FROM (${readmission_flags}))
SELECT * EXCLUDE (is_30day_readmission)
FROM flags
ANTI JOIN bronze_admissions AS history ON flags.event_id IS NOT DISTINCT FROM history.event_id
WHERE is_30day_readmission
