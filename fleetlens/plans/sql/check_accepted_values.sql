-- check_accepted_values: payment currencies outside the accepted list, with their counts.
SELECT currency AS value_field, count(*) AS n_records
FROM stage_payments
WHERE currency IS NOT NULL AND currency NOT IN ('EUR', 'USD', 'CAD', 'GBP')
GROUP BY currency
