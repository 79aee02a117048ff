-- fx_daily_rates: per calendar day and foreign currency, 1 / latest usable quote on or before the day.
WITH eur AS (
    SELECT * FROM stage_fx_rates WHERE from_currency = 'EUR'
),
currencies AS (
    SELECT DISTINCT to_currency AS currency FROM eur
),
usable AS (
    SELECT to_currency AS currency, date AS quote_date, max(1.0 / rate) AS inv
    FROM eur
    WHERE rate IS NOT NULL AND rate <> 0
    GROUP BY 1, 2
),
days AS (
    SELECT CAST(d AS DATE) AS date
    FROM range(TIMESTAMP '2024-07-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) AS t(d)
)
SELECT
    days.date,
    c.currency AS from_currency,
    'EUR' AS to_currency,
    (
        SELECT u.inv FROM usable AS u
        WHERE u.currency = c.currency AND u.quote_date <= days.date
        ORDER BY u.quote_date DESC
        LIMIT 1
    ) AS rate
FROM days CROSS JOIN currencies AS c
