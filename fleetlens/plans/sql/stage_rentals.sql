-- stage_rentals: one typed row per raw rental record.
SELECT
    rental_id, user_id, vehicle_id, package_id, start_city_id, end_city_id, promo_id, reservation_id, incident_id, start_time, end_time, status, distance_km, rental_cost, created_at, CAST(created_at AS DATE) AS created_date, updated_at,
    ingestion_timestamp
FROM (
    SELECT
        rental_id__raw AS rental_id,
        user_id__raw AS user_id,
        vehicle_id__raw AS vehicle_id,
        package_id__raw AS package_id,
        start_city_id__raw AS start_city_id,
        end_city_id__raw AS end_city_id,
        promo_id__raw AS promo_id,
        reservation_id__raw AS reservation_id,
        incident_id__raw AS incident_id,
        CASE WHEN regexp_full_match(start_time__raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN (TRY_CAST(replace(replace(start_time__raw, 'T', ' '), 'Z', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin' END AS start_time,
        CASE WHEN regexp_full_match(end_time__raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN (TRY_CAST(replace(replace(end_time__raw, 'T', ' '), 'Z', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin' END AS end_time,
        NULLIF(lower(regexp_replace(status__raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS status,
        COALESCE(CASE WHEN regexp_full_match(distance_km__raw, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(distance_km__raw AS DOUBLE) END, 0) AS distance_km,
        COALESCE(CASE WHEN regexp_full_match(rental_cost__raw, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(rental_cost__raw AS DOUBLE) END, 0) AS rental_cost,
        CASE WHEN regexp_full_match(created_at__raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN (TRY_CAST(replace(replace(created_at__raw, 'T', ' '), 'Z', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin' END AS created_at,
        CASE WHEN regexp_full_match(updated_at__raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN (TRY_CAST(replace(replace(updated_at__raw, 'T', ' '), 'Z', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin' END AS updated_at,
        ingestion_timestamp
    FROM (
        SELECT
            CASE WHEN json_type(d, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.id') END AS rental_id__raw,
        CASE WHEN json_type(d, '$.user_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.user_id') END AS user_id__raw,
        CASE WHEN json_type(d, '$.vehicle_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.vehicle_id') END AS vehicle_id__raw,
        CASE WHEN json_type(d, '$.package_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.package_id') END AS package_id__raw,
        CASE WHEN json_type(d, '$.start_city_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.start_city_id') END AS start_city_id__raw,
        CASE WHEN json_type(d, '$.end_city_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.end_city_id') END AS end_city_id__raw,
        CASE WHEN json_type(d, '$.promo_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.promo_id') END AS promo_id__raw,
        CASE WHEN json_type(d, '$.reservation_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.reservation_id') END AS reservation_id__raw,
        CASE WHEN json_type(d, '$.incident_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.incident_id') END AS incident_id__raw,
        CASE WHEN json_type(d, '$.start_time') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.start_time') END AS start_time__raw,
        CASE WHEN json_type(d, '$.end_time') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.end_time') END AS end_time__raw,
        CASE WHEN json_type(d, '$.status') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.status') END AS status__raw,
        CASE WHEN json_type(d, '$.distance_km') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.distance_km') END AS distance_km__raw,
        CASE WHEN json_type(d, '$.final_cost') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.final_cost') END AS rental_cost__raw,
        CASE WHEN json_type(d, '$.created_at') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.created_at') END AS created_at__raw,
        CASE WHEN json_type(d, '$.updated_at') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.updated_at') END AS updated_at__raw,
            timestamp AT TIME ZONE 'Europe/Berlin' AS ingestion_timestamp
        FROM (
            SELECT
                CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS d,
                timestamp
            FROM raw_rental
        )
    )
)
