-- latest_documents: the newest record of each rental document, unless it is a delete.
SELECT document_id, operation, timestamp, data, date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY document_id ORDER BY timestamp DESC, operation DESC, data DESC, date DESC
    ) AS rn
    FROM raw_rental
)
WHERE rn = 1 AND operation <> 'delete'
