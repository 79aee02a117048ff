-- stage_cities: one typed row per raw city record.
SELECT
    city_id, country_id, city_name, timezone, created_at, updated_at,
    ingestion_timestamp
FROM (
    SELECT
        city_id__raw AS city_id,
        country_id__raw AS country_id,
        NULLIF(regexp_replace(city_name__raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS city_name,
        NULLIF(regexp_replace(timezone__raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS timezone,
        CASE WHEN regexp_full_match(created_at__raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN (TRY_CAST(replace(replace(created_at__raw, 'T', ' '), 'Z', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin' END AS created_at,
        CASE WHEN regexp_full_match(updated_at__raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN (TRY_CAST(replace(replace(updated_at__raw, 'T', ' '), 'Z', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin' END AS updated_at,
        ingestion_timestamp
    FROM (
        SELECT
            CASE WHEN json_type(d, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.id') END AS city_id__raw,
        CASE WHEN json_type(d, '$.country_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.country_id') END AS country_id__raw,
        CASE WHEN json_type(d, '$.name') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.name') END AS city_name__raw,
        CASE WHEN json_type(d, '$.timezone') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.timezone') END AS timezone__raw,
        CASE WHEN json_type(d, '$.created_at') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.created_at') END AS created_at__raw,
        CASE WHEN json_type(d, '$.updated_at') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.updated_at') END AS updated_at__raw,
            timestamp AT TIME ZONE 'Europe/Berlin' AS ingestion_timestamp
        FROM (
            SELECT
                CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS d,
                timestamp
            FROM raw_catalog
            WHERE entity = 'city'
        )
    )
)
