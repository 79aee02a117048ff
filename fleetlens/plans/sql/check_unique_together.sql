-- check_unique_together: quote keys that occur in more than one row.
SELECT date, from_currency, to_currency, count(*) AS n_records
FROM stage_fx_rates
GROUP BY date, from_currency, to_currency
HAVING count(*) > 1
