-- The UTC time that the column "text" holds in ISO 8601 form, or null.
CASE WHEN regexp_full_match(
    text,
    '\s*\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\s*'
) THEN
    CASE WHEN regexp_matches(text, ':\d\d(\.\d+)?[+-]')
        THEN make_timestamp(epoch_us(TRY_CAST(trim(text) AS TIMESTAMPTZ)))
        ELSE TRY_CAST(trim(text) AS TIMESTAMP)
    END
END
