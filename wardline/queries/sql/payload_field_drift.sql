WITH fields AS (
    SELECT *, unnest(list_distinct(json_keys(payload))) AS field_name
    FROM (
        SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json END AS payload
        FROM (${all_deliveries})
    )
)
SELECT table_name, field_name,
       CASE
           WHEN sql_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           WHEN sql_type = 'VARCHAR' THEN 'string'
           ELSE lower(sql_type)
       END AS json_type,
       count(*) AS row_count,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       bool_or(list_contains(json_keys(event), field_name)) AS is_declared
FROM (SELECT *, json_type(payload, '/' || field_name) AS sql_type FROM fields)
GROUP BY ALL
