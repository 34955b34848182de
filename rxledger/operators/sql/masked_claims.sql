-- Claim-reversal pairs with quantity and price blanked on reversed rows.
SELECT c.id, c.ndc, c.npi,
       CASE WHEN r.claim_id IS NULL THEN c.quantity END AS quantity,
       CASE WHEN r.claim_id IS NULL THEN c.price END AS price,
       c.timestamp, c.source_file,
       CAST(CASE WHEN r.claim_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS reverted
FROM claim_records c
LEFT JOIN (SELECT claim_id FROM claim_reversals WHERE claim_id IS NOT NULL) r ON c.id = r.claim_id
