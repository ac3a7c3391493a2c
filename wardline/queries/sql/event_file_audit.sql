SELECT file_id, feed, verdict,
       CASE WHEN verdict = 'ok' THEN CAST(json_array_length(content) AS BIGINT) END AS record_count,
       CASE WHEN verdict = 'ok' THEN min(file_id) OVER (PARTITION BY feed, file_text) END
           AS first_file_id
FROM (${inspected_files})
