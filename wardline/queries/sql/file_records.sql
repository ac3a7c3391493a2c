SELECT file_id, feed, written_at,
       unnest(records) AS payload,
       CAST(generate_subscripts(records, 1) AS INTEGER) AS record_no
FROM (SELECT *, json_extract(content, '$[*]') AS records FROM (${inspected_files}))
WHERE verdict = 'ok' AND feed IN ('admissions', 'bed_events', 'diagnoses')
