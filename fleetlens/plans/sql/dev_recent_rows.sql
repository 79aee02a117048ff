-- dev_recent_rows: rental change records of the 30 days before the newest one.
SELECT *
FROM raw_rental
WHERE timestamp >= (SELECT max(timestamp) FROM raw_rental) - INTERVAL 30 DAY
