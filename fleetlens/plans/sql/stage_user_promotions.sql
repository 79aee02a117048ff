-- stage_user_promotions: one typed row per raw user_promotion record.
SELECT
    user_id, promo_id, redeemed_at, created_at,
    ingestion_timestamp
FROM (
    SELECT
        user_id__raw AS user_id,
        promo_id__raw AS promo_id,
        CASE WHEN regexp_full_match(redeemed_at__raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN (TRY_CAST(replace(replace(redeemed_at__raw, 'T', ' '), 'Z', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin' END AS redeemed_at,
        CASE WHEN regexp_full_match(created_at__raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') THEN (TRY_CAST(replace(replace(created_at__raw, 'T', ' '), 'Z', '') AS TIMESTAMP) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin' END AS created_at,
        ingestion_timestamp
    FROM (
        SELECT
            CASE WHEN json_type(d, '$.user_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.user_id') END AS user_id__raw,
        CASE WHEN json_type(d, '$.promo_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.promo_id') END AS promo_id__raw,
        CASE WHEN json_type(d, '$.redeemed_at') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.redeemed_at') END AS redeemed_at__raw,
        CASE WHEN json_type(d, '$.created_at') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d, '$.created_at') END AS created_at__raw,
            timestamp AT TIME ZONE 'Europe/Berlin' AS ingestion_timestamp
        FROM (
            SELECT
                CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS d,
                timestamp
            FROM raw_user_promotion
        )
    )
)
