-- check_not_null: staged rentals without a rental id.
SELECT * FROM stage_rentals WHERE rental_id IS NULL
