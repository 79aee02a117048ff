-- check_references: refunds whose payment id matches no staged payment.
SELECT r.payment_id AS from_field
FROM stage_refunds AS r
WHERE r.payment_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stage_payments AS p WHERE p.payment_id = r.payment_id)
