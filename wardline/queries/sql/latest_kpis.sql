SELECT table_name,
       CAST(row_number() OVER newest AS INTEGER) AS row_no,
       report_date, ward, volume, flagged, headline
FROM (${gold_refresh})
WINDOW newest AS (PARTITION BY table_name ORDER BY report_date DESC NULLS LAST, ward NULLS LAST)
QUALIFY row_no <= 20
