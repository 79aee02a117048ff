-- check_unique: rental ids staged more than once, with their counts.
SELECT rental_id AS unique_field, count(*) AS n_records
FROM stage_rentals
WHERE rental_id IS NOT NULL
GROUP BY rental_id
HAVING count(*) > 1
