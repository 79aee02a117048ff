-- stage_promotions: one typed row per raw promotion record.
SELECT
    promo_id, promo_code, discount_amount, discount_type, start_date, end_date, created_at,
    ingestion_timestamp
FROM (
    SELECT
        promo_id__raw AS promo_id,
        NULLIF(lower(regexp_replace(promo_code__raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS promo_code,
        CASE WHEN regexp_full_match(discount_amount__raw, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(discount_amount__raw AS DOUBLE) END AS discount_amount,
        NULLIF(lower(regexp_replace(discount_type__raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS discount_type,
        CASE WHEN regexp_full_match(start_date__raw, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(start_date__raw AS DATE) END AS start_date,
        CASE WHEN regexp_full_match(end_date__raw, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(end_date__raw AS DATE) END AS end_date,
        CASE WHEN regexp_full_match(created_at__raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN (TRY_CAST(replace(replace(created_at__raw, 'T', ' '), 'Z', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin' END AS created_at,
        ingestion_timestamp
    FROM (
        SELECT
            CASE WHEN json_type(d, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.id') END AS promo_id__raw,
        CASE WHEN json_type(d, '$.code') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.code') END AS promo_code__raw,
        CASE WHEN json_type(d, '$.discount_amount') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.discount_amount') END AS discount_amount__raw,
        CASE WHEN json_type(d, '$.discount_type') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.discount_type') END AS discount_type__raw,
        CASE WHEN json_type(d, '$.start_date') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.start_date') END AS start_date__raw,
        CASE WHEN json_type(d, '$.end_date') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.end_date') END AS end_date__raw,
        CASE WHEN json_type(d, '$.created_at') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.created_at') END AS created_at__raw,
            timestamp AT TIME ZONE 'Europe/Berlin' AS ingestion_timestamp
        FROM (
            SELECT
                CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS d,
                timestamp
            FROM raw_catalog
            WHERE entity = 'promotion'
        )
    )
)
