SELECT *,
       CASE
           WHEN file_text IS NULL THEN 'missing'
           WHEN regexp_full_match(file_text, '[ \t\r\n]*') THEN 'blank'
           WHEN content IS NULL THEN 'malformed'
           WHEN json_type(content) = 'ARRAY'
               AND list_has_all(['OBJECT'], json_type(content, '$[*]')) THEN 'ok'
           ELSE 'not_records'
       END AS verdict
FROM (SELECT *, CASE WHEN json_valid(file_text) THEN file_text END AS content FROM event_files)
