-- stage_vehicles: one typed row per raw vehicle record.
SELECT
    vehicle_id, city_id, model_id, fleet_id, status, battery_level, fuel_level, created_at, updated_at,
    ingestion_timestamp
FROM (
    SELECT
        vehicle_id__raw AS vehicle_id,
        city_id__raw AS city_id,
        model_id__raw AS model_id,
        fleet_id__raw AS fleet_id,
        NULLIF(lower(regexp_replace(status__raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS status,
        COALESCE(CASE WHEN regexp_full_match(battery_level__raw, '[+-]?\d+') THEN TRY_CAST(battery_level__raw AS BIGINT) END, 0) AS battery_level,
        COALESCE(CASE WHEN regexp_full_match(fuel_level__raw, '[+-]?\d+') THEN TRY_CAST(fuel_level__raw AS BIGINT) END, 0) AS fuel_level,
        CASE WHEN regexp_full_match(created_at__raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN (TRY_CAST(replace(replace(created_at__raw, 'T', ' '), 'Z', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin' END AS created_at,
        CASE WHEN regexp_full_match(updated_at__raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN (TRY_CAST(replace(replace(updated_at__raw, 'T', ' '), 'Z', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin' END AS updated_at,
        ingestion_timestamp
    FROM (
        SELECT
            CASE WHEN json_type(d, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.id') END AS vehicle_id__raw,
        CASE WHEN json_type(d, '$.city_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.city_id') END AS city_id__raw,
        CASE WHEN json_type(d, '$.model_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.model_id') END AS model_id__raw,
        CASE WHEN json_type(d, '$.fleet_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.fleet_id') END AS fleet_id__raw,
        CASE WHEN json_type(d, '$.status') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.status') END AS status__raw,
        CASE WHEN json_type(d, '$.battery_level') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.battery_level') END AS battery_level__raw,
        CASE WHEN json_type(d, '$.fuel_level') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.fuel_level') END AS fuel_level__raw,
        CASE WHEN json_type(d, '$.created_at') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.created_at') END AS created_at__raw,
        CASE WHEN json_type(d, '$.updated_at') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.updated_at') END AS updated_at__raw,
            timestamp AT TIME ZONE 'Europe/Berlin' AS ingestion_timestamp
        FROM (
            SELECT
                CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS d,
                timestamp
            FROM raw_vehicle
        )
    )
)
