-- dates_dim: one row per calendar day with calendar numbers, period starts and names.
SELECT
    CAST(d AS DATE) AS date,
    year(d) AS year,
    month(d) AS month,
    day(d) AS day,
    weekofyear(d) AS iso_week,
    isoyear(d) AS iso_year,
    CAST(d AS DATE) - CAST(dayofweek(d) AS INTEGER) AS week_start_date,
    CAST(date_trunc('month', d) AS DATE) AS month_start_date,
    CAST(date_trunc('quarter', d) AS DATE) AS quarter_start_date,
    CAST(date_trunc('year', d) AS DATE) AS year_start_date,
    strftime(d, '%A') AS day_name,
    strftime(d, '%B') AS month_name,
    dayofweek(d) IN (0, 6) AS is_weekend
FROM range(TIMESTAMP '2024-07-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) AS t(d)
