-- stage_ticket_history: one typed row per raw ticket_history record.
SELECT
    history_id, ticket_id, changed_by, field_changed, old_value, new_value, changed_at,
    ingestion_timestamp
FROM (
    SELECT
        history_id__raw AS history_id,
        ticket_id__raw AS ticket_id,
        NULLIF(lower(regexp_replace(changed_by__raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS changed_by,
        NULLIF(lower(regexp_replace(field_changed__raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS field_changed,
        NULLIF(lower(regexp_replace(old_value__raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS old_value,
        NULLIF(lower(regexp_replace(new_value__raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS new_value,
        CASE WHEN regexp_full_match(changed_at__raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN (TRY_CAST(replace(replace(changed_at__raw, 'T', ' '), 'Z', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin' END AS changed_at,
        ingestion_timestamp
    FROM (
        SELECT
            CASE WHEN json_type(d, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.id') END AS history_id__raw,
        CASE WHEN json_type(d, '$.ticket_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.ticket_id') END AS ticket_id__raw,
        CASE WHEN json_type(d, '$.changed_by') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.changed_by') END AS changed_by__raw,
        CASE WHEN json_type(d, '$.field_changed') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.field_changed') END AS field_changed__raw,
        CASE WHEN json_type(d, '$.old_value') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.old_value') END AS old_value__raw,
        CASE WHEN json_type(d, '$.new_value') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.new_value') END AS new_value__raw,
        CASE WHEN json_type(d, '$.changed_at') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.changed_at') END AS changed_at__raw,
            timestamp AT TIME ZONE 'Europe/Berlin' AS ingestion_timestamp
        FROM (
            SELECT
                CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS d,
                timestamp
            FROM raw_support
            WHERE entity = 'ticket_history'
        )
    )
)
