-- stage_trip_packages: one typed row per raw trip_package record.
SELECT
    package_id, package_name, active_from, active_to, created_at,
    ingestion_timestamp
FROM (
    SELECT
        package_id__raw AS package_id,
        NULLIF(lower(regexp_replace(package_name__raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS package_name,
        CASE WHEN regexp_full_match(active_from__raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN (TRY_CAST(replace(replace(active_from__raw, 'T', ' '), 'Z', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin' END AS active_from,
        CASE WHEN regexp_full_match(active_to__raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN (TRY_CAST(replace(replace(active_to__raw, 'T', ' '), 'Z', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin' END AS active_to,
        CASE WHEN regexp_full_match(created_at__raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN (TRY_CAST(replace(replace(created_at__raw, 'T', ' '), 'Z', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin' END AS created_at,
        ingestion_timestamp
    FROM (
        SELECT
            CASE WHEN json_type(d, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.id') END AS package_id__raw,
        CASE WHEN json_type(d, '$.name') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.name') END AS package_name__raw,
        CASE WHEN json_type(d, '$.active_from') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.active_from') END AS active_from__raw,
        CASE WHEN json_type(d, '$.active_to') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.active_to') END AS active_to__raw,
        CASE WHEN json_type(d, '$.created_at') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.created_at') END AS created_at__raw,
            timestamp AT TIME ZONE 'Europe/Berlin' AS ingestion_timestamp
        FROM (
            SELECT
                CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS d,
                timestamp
            FROM raw_catalog
            WHERE entity = 'trip_package'
        )
    )
)
